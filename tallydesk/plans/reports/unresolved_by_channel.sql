SELECT report_day, channel, count(*) AS unresolved_count,
       row_number() OVER (PARTITION BY report_day ORDER BY count(*) DESC, channel)::INTEGER
           AS row_no
FROM (${fetched_project_tickets})
WHERE report_day IS NOT NULL AND channel IS NOT NULL AND NOT closed
GROUP BY report_day, channel
