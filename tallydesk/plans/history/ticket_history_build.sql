WITH islands AS (
    SELECT *, version_no - row_number() OVER (
        PARTITION BY ticket_key, status_snapshot, assignee ORDER BY version_no) AS island
    FROM (${dated_versions})
),
periods AS (
    SELECT ticket_key, status_snapshot, assignee, min(version_no) AS first_version,
           timezone('UTC', min(updated)) AS valid_from, count(*) AS versions
    FROM islands GROUP BY ticket_key, status_snapshot, assignee, island
)
SELECT ticket_key, (row_number() OVER in_order)::INTEGER AS period_no, status_snapshot, assignee,
       valid_from, lead(valid_from) OVER in_order AS valid_to, versions
FROM periods
WINDOW in_order AS (PARTITION BY ticket_key ORDER BY first_version)
