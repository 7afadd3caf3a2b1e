WITH phone AS (
    SELECT date_trunc('hour', queued_utc) AS hour_start, count(*) AS calls
    FROM (${queued_contacts}) WHERE NOT ${is_excluded_queue} GROUP BY ALL
),
written AS (
    SELECT channel, date_trunc('hour', timezone('UTC', created)) AS later, count(*) AS raised
    FROM tickets WHERE project = '10000' GROUP BY ALL
),
hours(hour_start) AS (
    SELECT * FROM range(TIMESTAMP '2023-08-07 04:00', TIMESTAMP '2023-11-13 05:00', INTERVAL 1 HOUR)
),
paired AS (
    SELECT *, hour_start + to_hours(lag_hours) AS later,
           unnest(['Email', 'Portal', 'Live Chat']) AS channel
    FROM (SELECT *, unnest(range(-6, 7))::INTEGER AS lag_hours FROM hours)
    WHERE later IN (SELECT * FROM hours)
)
SELECT channel, lag_hours, count(*) AS pairs,
       nullif(corr(coalesce(calls, 0), coalesce(raised, 0)), 'NaN'::DOUBLE) AS correlation
FROM paired LEFT JOIN phone USING (hour_start) LEFT JOIN written USING (channel, later)
GROUP BY ALL
