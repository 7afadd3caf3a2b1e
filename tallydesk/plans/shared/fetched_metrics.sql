-- The last reported figure of every hour, queue and agent.
SELECT hour_start, queue_id, agent_id, contacts_queued
FROM (${landed_results})
QUALIFY row_number() OVER (
    PARTITION BY hour_start, queue_id, agent_id
    ORDER BY fetched_at DESC, page_id DESC, result_no DESC) = 1
