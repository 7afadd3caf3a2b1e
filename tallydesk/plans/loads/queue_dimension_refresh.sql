SELECT coalesce(listed.queue_id, queues.queue_id) AS queue_id,
       if(listed.queue_id IS NULL, queues.queue_name, listed.queue_name) AS queue_name,
       queues.queue_name AS old_name,
       CASE WHEN queues.queue_id IS NULL THEN 'added'
            WHEN listed.queue_id IS NULL THEN 'unlisted'
            WHEN listed.queue_name IS DISTINCT FROM queues.queue_name THEN 'renamed'
            ELSE 'same' END AS outcome
FROM queues FULL JOIN (${listed_queues}) AS listed ON listed.queue_id = queues.queue_id
