SELECT assignee, min(report_day) AS first_day, max(report_day) AS last_day, count(*) AS red_days,
       sum(tickets_created)::BIGINT AS n_tickets, max(report_day) = final_day AS ongoing
FROM (
    SELECT *, max(report_day) OVER (PARTITION BY assignee) AS final_day,
           row_number() OVER (PARTITION BY assignee ORDER BY report_day)
           - row_number() OVER (PARTITION BY assignee, close_pct < 75 ORDER BY report_day) AS island
    FROM (${working_days})
)
WHERE close_pct < 75
GROUP BY assignee, island, final_day
HAVING count(*) >= 3
