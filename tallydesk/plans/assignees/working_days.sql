-- The close rate of each assignee on each day on which they got a ticket of the reported project.
SELECT assignee, created_day AS report_day, ${close_rate_columns}
FROM (${local_tickets})
WHERE project = '10000' AND created IS NOT NULL AND assignee IS NOT NULL
GROUP BY ALL
