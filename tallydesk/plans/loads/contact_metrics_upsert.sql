SELECT timezone('UTC', hour_start) AS hour_start, queue_id, agent_id, contacts_queued,
       CASE WHEN NOT fetched THEN 'untouched'
            WHEN bool_and(fetched) OVER same_key THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM (
    SELECT *, false AS fetched FROM contact_metrics
    UNION ALL BY NAME
    SELECT *, true AS fetched FROM (${fetched_metrics})
)
WINDOW same_key AS (PARTITION BY hour_start, queue_id, agent_id)
QUALIFY fetched OR NOT bool_or(fetched) OVER same_key
