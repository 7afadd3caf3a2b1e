SELECT hour_start, queue_id, agent_id, epoch(hour_start)::BIGINT AS start_unix,
       epoch(hour_start)::BIGINT + 3600 AS end_unix, count(*) AS contacts_queued
FROM (SELECT *, date_trunc('hour', queued_utc) AS hour_start FROM (${queued_contacts}))
GROUP BY ALL
