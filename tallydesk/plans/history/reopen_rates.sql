WITH versions AS (${dated_versions}),
resolution_versions AS (
    SELECT * FROM versions
    QUALIFY resolved IS NOT NULL
        AND lag(resolved) OVER (PARTITION BY ticket_key ORDER BY version_no) IS NULL
),
waits AS (
    SELECT assignee, (
        SELECT epoch_us(min(later.updated)) FROM versions AS later
        WHERE later.ticket_key = own.ticket_key AND later.version_no > own.version_no
          AND later.resolved IS NULL
    ) - epoch_us(updated) AS wait
    FROM resolution_versions AS own
)
SELECT assignee, count(*) AS resolutions, count(wait) AS reopened,
       count(wait) / count(*) AS reopen_share, avg(wait) / 3.6e9 AS avg_hours_to_reopen
FROM waits
GROUP BY assignee
