SELECT zone_name, timezone(zone_name, queued_at)::DATE AS local_day,
       hour(timezone(zone_name, queued_at))::INTEGER AS local_hour, count(*) AS contacts
FROM (
    SELECT queued_at, unnest(['America/New_York', 'Asia/Kolkata']) AS zone_name
    FROM (${queued_contacts}) WHERE NOT ${is_excluded_queue}
)
GROUP BY ALL
