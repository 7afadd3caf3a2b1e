WITH gaps AS (
    SELECT *, epoch_us(queued_at)
           - epoch_us(lag(queued_at) OVER (PARTITION BY agent_id ORDER BY queued_at)) AS gap
    FROM (SELECT DISTINCT * FROM contacts WHERE agent_id IS NOT NULL AND queued_at IS NOT NULL)
)
SELECT agent_id, timezone('UTC', min(queued_at)) AS first_queued,
       timezone('UTC', max(queued_at)) AS last_queued, count(*) AS contacts
FROM (
    SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY agent_id ORDER BY queued_at) AS run
    FROM gaps
)
GROUP BY agent_id, run
