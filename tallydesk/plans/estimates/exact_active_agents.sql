WITH served AS (
    SELECT DISTINCT queue_id, day, agent_id FROM (${queued_contacts}) WHERE agent_id IS NOT NULL
)
SELECT own.queue_id, own.day,
       count(DISTINCT agent_id) FILTER (served.day = own.day) AS agents_day,
       count(DISTINCT agent_id) AS agents_28d
FROM (SELECT DISTINCT queue_id, day FROM served) AS own
JOIN served ON served.queue_id = own.queue_id AND own.day - served.day BETWEEN 0 AND 27
GROUP BY ALL
