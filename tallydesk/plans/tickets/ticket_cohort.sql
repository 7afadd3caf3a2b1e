SELECT * REPLACE (${ticket_times_in_utc}),
       timezone('America/New_York', tickets.created)::DATE AS report_day
FROM tickets
WHERE project = '10000' AND created IS NOT NULL
