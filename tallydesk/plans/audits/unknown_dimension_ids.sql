WITH figures AS (${named_figures})
SELECT dimension, missing_id, count(*) AS metric_rows, sum(figure) AS contacts_queued,
       timezone('UTC', min(hour_start)) AS first_hour, timezone('UTC', max(hour_start)) AS last_hour
FROM (
    SELECT 'queue' AS dimension, queue_id AS missing_id, figure, hour_start
    FROM figures ANTI JOIN queues USING (queue_id)
    UNION ALL
    SELECT 'agent', agent_id, figure, hour_start FROM figures ANTI JOIN agents USING (agent_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
