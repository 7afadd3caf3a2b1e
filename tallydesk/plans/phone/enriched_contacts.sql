SELECT timezone('UTC', hour_start) AS hour_start, queue_id, agent_id, contacts_queued, username,
       queue_name
FROM (${named_figures}) LEFT JOIN agents USING (agent_id)
WHERE NOT ${is_excluded_queue}
