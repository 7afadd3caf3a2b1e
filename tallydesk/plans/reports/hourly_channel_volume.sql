WITH cohorts AS MATERIALIZED (
    SELECT * FROM (${fetched_project_tickets}) WHERE report_day IS NOT NULL
),
hours AS (
    SELECT report_day, channel, local_hour, 1 AS volume
    FROM cohorts WHERE channel IN ('Email', 'Portal', 'Live Chat')
    UNION ALL
    SELECT report_day, 'Phone', 0, 0 FROM cohorts
    UNION ALL
    SELECT report_day, 'Phone', local_hour, trunc(sum(figure))::BIGINT
    FROM (${fetched_figures}) GROUP BY report_day, local_hour
)
SELECT report_day, channel, coalesce(COLUMNS('^\d'), 0)::BIGINT AS "\0"
FROM (SELECT report_day, channel, volume, ${day_part_of_hour} AS day_part FROM hours)
PIVOT (sum(volume) FOR day_part IN (
    '12am-6am', '7am', '8am', '9am', '10am', '11am', '12pm',
    '1pm', '2pm', '3pm', '4pm', '5pm', '6pm', '7pm-11pm'))
