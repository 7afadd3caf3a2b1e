WITH versions AS (
    SELECT ticket_key, version_no, assignee, epoch_us(updated) AS start,
           lead(start, 1, epoch_us(TIMESTAMPTZ '2023-11-13 00:00:00-05')) OVER (
               PARTITION BY ticket_key ORDER BY version_no) - start AS lasted,
           CASE WHEN resolved IS NOT NULL OR status_snapshot = 'Resolved' THEN 'stopped'
                WHEN status_snapshot = 'Waiting for Customer' THEN 'paused'
                ELSE 'running' END AS clock
    FROM (${dated_versions})
    WHERE updated < TIMESTAMPTZ '2023-11-13 00:00:00-05'
),
timed AS (
    SELECT *, (sum(lasted) FILTER (clock = 'running') OVER (
               PARTITION BY ticket_key ORDER BY version_no))::BIGINT - 86400000000 AS overrun
    FROM versions
)
SELECT ticket_key,
       last(clock ORDER BY version_no) AS state,
       coalesce(sum(lasted) FILTER (clock = 'running'), 0) / 3.6e9 AS running_hours,
       coalesce(sum(lasted) FILTER (clock = 'paused'), 0) / 3.6e9 AS paused_hours,
       make_timestamp(first(start + lasted - overrun ORDER BY version_no) FILTER (overrun > 0))
           AS breached_at,
       first(assignee ORDER BY version_no) FILTER (overrun > 0) AS breached_with
FROM timed
GROUP BY ticket_key
