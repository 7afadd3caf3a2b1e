SELECT queue_id, date_trunc('hour', queued_utc) AS hour_start, queue_name,
       count(*) AS contacts_queued, count(*) - count(agent_id) AS unanswered
FROM (${queued_contacts})
GROUP BY ALL
