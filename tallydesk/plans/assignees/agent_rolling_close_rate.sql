WITH days AS (${working_days})
SELECT own.assignee, own.report_day,
       (sum(week.tickets_created) FILTER (week.assignee = own.assignee))::BIGINT AS created_7d,
       (sum(week.tickets_closed) FILTER (week.assignee = own.assignee))::BIGINT AS closed_7d,
       closed_7d / created_7d * 100 AS close_pct_7d,
       sum(week.tickets_closed) FILTER (week.assignee <> own.assignee)
           / sum(week.tickets_created) FILTER (week.assignee <> own.assignee) * 100 AS others_pct_7d
FROM days AS own JOIN days AS week ON week.report_day BETWEEN own.report_day - 6 AND own.report_day
GROUP BY own.assignee, own.report_day
