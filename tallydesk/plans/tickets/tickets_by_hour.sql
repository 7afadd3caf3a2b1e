SELECT created_day AS report_day, channel, local_hour, count(*) AS volume
FROM (${local_tickets})
WHERE project = '10000' AND created IS NOT NULL AND channel IN ('Email', 'Portal', 'Live Chat')
GROUP BY ALL
