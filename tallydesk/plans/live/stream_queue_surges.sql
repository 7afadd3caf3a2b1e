WITH windows AS (
    SELECT queue_id,
           time_bucket(INTERVAL 15 MINUTE, queued_utc) - to_minutes(back) AS window_start,
           count(*) AS contacts
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM (${queued_contacts}))
    GROUP BY ALL
)
SELECT windows.*, coalesce(earlier.contacts, 0) AS contacts_before
FROM windows
LEFT JOIN windows AS earlier ON earlier.queue_id = windows.queue_id
    AND earlier.window_start = windows.window_start - INTERVAL 1 HOUR
WHERE windows.contacts >= 3 AND windows.contacts >= 3 * contacts_before
