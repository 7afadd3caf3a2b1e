-- One row per contact of a standard queue that has a time, with its local date and hour.
SELECT DISTINCT *,
       timezone('America/New_York', queued_at)::DATE AS day,
       hour(timezone('America/New_York', queued_at))::INTEGER AS local_hour,
       timezone('UTC', queued_at) AS queued_utc
FROM contacts JOIN queues USING (queue_id)
WHERE queued_at IS NOT NULL
