-- Every standard queue's contacts in every clock hour of the history, idle hours included.
SELECT queue_id, day, local_hour, count(contact_id) AS contacts
FROM (
    SELECT queue_id, day, unnest(range(24))::INTEGER AS local_hour
    FROM (SELECT queue_id, DATE '2023-08-07' + unnest(range(98))::INTEGER AS day FROM queues)
)
LEFT JOIN (${queued_contacts}) USING (queue_id, day, local_hour)
GROUP BY ALL
