WITH calls AS (
    SELECT DISTINCT *, timezone('America/New_York', queued_at)::DATE AS day,
           timezone('America/New_York', exported_at)::DATE AS arrival_day
    FROM contacts LEFT JOIN queues USING (queue_id)
),
versions AS (
    SELECT DISTINCT *, timezone('America/New_York', created)::DATE AS day,
           timezone('America/New_York', received_at)::DATE AS arrival_day
    FROM ticket_updates
),
passed_days AS (
    SELECT unnest(range(DATE '2023-08-07', min(today), INTERVAL 1 DAY))::DATE AS passed
    FROM (SELECT max(arrival_day) AS today FROM calls
          UNION ALL SELECT max(arrival_day) FROM versions)
    HAVING count(today) = 2
),
closings AS (
    SELECT passed AS day, greatest(
        (SELECT min(exported_at) FROM calls WHERE arrival_day > passed),
        (SELECT min(received_at) FROM versions WHERE arrival_day > passed)) AS closed_at
    FROM passed_days
),
known_in_time AS (
    SELECT versions.*, status_snapshot IS DISTINCT FROM 'Resolved' AS unresolved
    FROM versions JOIN closings USING (day)
    WHERE received_at <= closed_at
    QUALIFY project = '10000' AND row_number() OVER (
        PARTITION BY day, ticket_key ORDER BY updated DESC NULLS LAST, update_id DESC) = 1
),
late AS (
    SELECT day, count(*) FILTER (is_call) AS contacts, count(*) FILTER (NOT is_call) AS updates
    FROM (SELECT day, exported_at AS arrived_at, true AS is_call FROM calls
          UNION ALL SELECT day, received_at, false FROM versions)
    LEFT JOIN closings USING (day)
    WHERE day < DATE '2023-08-07' OR arrived_at > closed_at
    GROUP BY day
),
busy_queues AS (
    SELECT day, count(DISTINCT queue_name) AS names
    FROM calls JOIN closings USING (day)
    WHERE exported_at <= closed_at AND NOT ${is_excluded_queue}
    GROUP BY day
)
SELECT day AS report_day,
       timezone('UTC', closed_at) AS closed_at,
       count(DISTINCT assignee) AS scorecard_rows,
       count(*) FILTER (unresolved) AS detail_rows,
       count(DISTINCT channel) FILTER (unresolved) AS channel_rows,
       count(DISTINCT closed_at)
           + count(DISTINCT channel) FILTER (channel IN ('Email', 'Portal', 'Live Chat'))
           AS volume_rows,
       coalesce(max(names), 0) AS queue_rows,
       coalesce(max(late.contacts), 0) AS late_contacts,
       coalesce(max(late.updates), 0) AS late_updates
FROM closings
FULL JOIN late USING (day)
LEFT JOIN busy_queues USING (day)
LEFT JOIN known_in_time USING (day)
GROUP BY day, closed_at
