SELECT day AS report_day,
       count(DISTINCT assignee) AS scorecard_rows,
       count(*) FILTER (NOT closed) AS detail_rows,
       count(DISTINCT channel) FILTER (NOT closed) AS channel_rows,
       1 + count(DISTINCT channel) FILTER (channel IN ('Email', 'Portal', 'Live Chat'))
           AS volume_rows,
       (SELECT count(DISTINCT queue_name) FROM (${named_figures}) AS figures
        WHERE figures.report_day = day AND NOT ${is_excluded_queue}) AS queue_rows
FROM (${history_days}) LEFT JOIN (${local_tickets}) ON created_day = day AND project = '10000'
GROUP BY day
