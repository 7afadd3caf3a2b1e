WITH RECURSIVE links AS MATERIALIZED (
    SELECT agent_id, queue_id
    FROM contacts JOIN queues USING (queue_id)
    WHERE agent_id IS NOT NULL
    GROUP BY agent_id, queue_id HAVING count(DISTINCT contact_id) >= 10
),
reachable(queue_id, origin) AS (
    SELECT queue_id, queue_id FROM links
    UNION
    SELECT onward.queue_id, origin
    FROM reachable JOIN links USING (queue_id) JOIN links AS onward USING (agent_id)
),
pools AS (SELECT queue_id, min(origin) AS pool_id FROM reachable GROUP BY queue_id),
members AS (
    SELECT 'queue' AS member_kind, queue_id AS member_id, pool_id FROM pools
    UNION
    SELECT 'agent', agent_id, pool_id FROM links JOIN pools USING (queue_id)
)
SELECT *, count(*) FILTER (member_kind = 'agent') OVER (PARTITION BY pool_id) AS pool_agents,
       count(*) FILTER (member_kind = 'queue') OVER (PARTITION BY pool_id) AS pool_queues
FROM members
