SELECT channel, trunc(coalesce(COLUMNS('^\d'), 0))::BIGINT AS "\0"
FROM (
    SELECT channel, local_hour, 1 AS volume FROM (${local_tickets})
    WHERE project = '10000' AND created IS NOT NULL AND channel IN ('Email', 'Portal', 'Live Chat')
    UNION ALL
    SELECT 'Phone', local_hour, figure FROM (${named_figures}) WHERE NOT ${is_excluded_queue}
    UNION ALL
    SELECT 'Phone', 0, 0
)
PIVOT (sum(volume) FOR local_hour IN (
    0 AS "12am", 1 AS "1am", 2 AS "2am", 3 AS "3am", 4 AS "4am", 5 AS "5am",
    6 AS "6am", 7 AS "7am", 8 AS "8am", 9 AS "9am", 10 AS "10am", 11 AS "11am",
    12 AS "12pm", 13 AS "1pm", 14 AS "2pm", 15 AS "3pm", 16 AS "4pm", 17 AS "5pm",
    18 AS "6pm", 19 AS "7pm", 20 AS "8pm", 21 AS "9pm", 22 AS "10pm", 23 AS "11pm"))
