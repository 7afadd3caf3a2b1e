SELECT project, opening,
       count(*) FILTER (created_day < '2023-08-18' AND (resolved_day < '2023-08-18') IS NOT TRUE)
           AS open_tickets,
       opening - open_tickets AS difference
FROM backlog_openings FULL JOIN (${local_tickets}) USING (project)
WHERE project IS NOT NULL
GROUP BY project, opening
