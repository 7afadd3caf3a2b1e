WITH days AS (
    SELECT queue_name, report_day, trunc(sum(figure))::BIGINT AS contacts_queued
    FROM (${named_figures})
    WHERE queue_name IS NOT NULL AND NOT ${is_excluded_queue}
    GROUP BY ALL
)
SELECT days.*, coalesce(earlier.contacts_queued, 0) AS week_before,
       (days.contacts_queued - week_before) / nullif(week_before, 0) * 100 AS change_pct
FROM days
LEFT JOIN days AS earlier
    ON earlier.queue_name = days.queue_name AND earlier.report_day = days.report_day - 7
