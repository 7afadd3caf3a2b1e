SELECT report_day, channel, ${day_part_of_hour} AS day_part, count(*) AS volume
FROM (
    SELECT day AS report_day, 'Phone' AS channel, local_hour
    FROM (${queued_contacts}) WHERE NOT ${is_excluded_queue}
    UNION ALL
    SELECT created_day, channel, hour(timezone('America/New_York', created))
    FROM (${current_versions})
    WHERE project = '10000' AND created IS NOT NULL AND channel IN ('Email', 'Portal', 'Live Chat')
)
GROUP BY ALL
