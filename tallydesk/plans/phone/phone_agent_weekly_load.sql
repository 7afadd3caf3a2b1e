WITH answered AS (
    SELECT *, date_trunc('week', day)::DATE AS week_start
    FROM (${queued_contacts}) WHERE agent_id IS NOT NULL
),
shares AS (
    SELECT agent_id, week_start, queue_id, count(*) AS taken,
           count(*) / sum(count(*)) OVER (PARTITION BY queue_id, week_start) AS share
    FROM answered GROUP BY agent_id, week_start, queue_id
),
weeks AS (
    SELECT agent_id, week_start, count(*) AS contacts, count(DISTINCT day)::INTEGER AS active_days
    FROM answered GROUP BY ALL
)
SELECT agent_id, week_start, username, contacts, active_days, queue_id AS main_queue_id,
       share AS share_of_queue
FROM weeks JOIN shares USING (agent_id, week_start) LEFT JOIN agents USING (agent_id)
QUALIFY row_number() OVER (PARTITION BY agent_id, week_start ORDER BY taken DESC, queue_id) = 1
