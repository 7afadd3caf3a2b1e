WITH counts AS (
    SELECT date_trunc('hour', timezone('UTC', queued_at)) AS hour, queue_id, agent_id,
           count(DISTINCT contact_id) AS n
    FROM contacts
    WHERE queued_at IS NOT NULL
    GROUP BY ALL
),
figures AS (
    SELECT date_trunc('hour', timezone('UTC', hour_start)) AS hour, queue_id, agent_id,
           sum(CASE WHEN isfinite(contacts_queued) THEN contacts_queued ELSE 0 END) AS figure
    FROM contact_metrics
    GROUP BY ALL
),
cells AS (
    SELECT timezone('America/New_York', timezone('UTC', coalesce(c.hour, f.hour)))::DATE
               AS report_day,
           coalesce(c.queue_id, f.queue_id) AS queue_id, n, figure,
           abs(coalesce(n, 0) - coalesce(figure, 0)) AS difference
    FROM counts c FULL JOIN figures f
      ON c.hour = f.hour
     AND c.queue_id IS NOT DISTINCT FROM f.queue_id AND c.agent_id IS NOT DISTINCT FROM f.agent_id
)
SELECT report_day, queue_id, queue_name,
       coalesce(sum(n), 0)::BIGINT AS counted,
       coalesce(sum(figure), 0) AS reported,
       sum(difference) AS gap,
       count(*) FILTER (figure IS NULL) AS only_counted,
       count(*) FILTER (n IS NULL) AS only_reported,
       count(*) FILTER (abs(n - figure) <= 1e-6) AS agreeing,
       count(*) FILTER (abs(n - figure) > 1e-6) AS differing
FROM cells LEFT JOIN queues USING (queue_id)
GROUP BY ALL
