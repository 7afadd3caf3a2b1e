WITH hours(hour_start) AS (
    SELECT * FROM range(TIMESTAMP '2023-08-16 04:00', TIMESTAMP '2023-09-06 04:00', INTERVAL 1 HOUR)
    UNION ALL
    SELECT * FROM range(TIMESTAMP '2023-11-04 04:00', TIMESTAMP '2023-11-07 05:00', INTERVAL 1 HOUR)
),
judged AS (
    SELECT page_id, page_token, date_trunc('hour', timezone('UTC', hour_start)) AS hour_start,
           ${body_as_json} ->> '$.NextToken' AS next_token,
           json_type(${body_as_json}, '$.MetricResults') = 'ARRAY' AS usable
    FROM metric_pages
),
untaken AS (
    SELECT hour_start, next_token FROM judged WHERE usable
    EXCEPT SELECT hour_start, page_token FROM judged WHERE usable
)
SELECT *, CASE WHEN usable_pages = 0 THEN 'missing'
               WHEN open_tokens > 0 THEN 'partial' ELSE 'complete' END AS verdict
FROM (
    SELECT hour_start, count(page_id) AS pages, count(*) FILTER (usable) AS usable_pages,
           (SELECT count(next_token) FROM untaken WHERE untaken.hour_start = hours.hour_start)
               AS open_tokens
    FROM hours LEFT JOIN judged USING (hour_start)
    GROUP BY hour_start
)
