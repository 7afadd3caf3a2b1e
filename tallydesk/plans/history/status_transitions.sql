WITH stays AS (
    SELECT * FROM (${dated_versions})
    QUALIFY version_no = 1 OR status_snapshot IS DISTINCT FROM
        lag(status_snapshot) OVER (PARTITION BY ticket_key ORDER BY version_no)
),
steps AS (
    SELECT ticket_key, status_snapshot AS from_status,
           lead(status_snapshot) OVER in_order AS to_status,
           epoch_us(lead(updated) OVER in_order) - epoch_us(updated) AS wait
    FROM stays
    WINDOW in_order AS (PARTITION BY ticket_key ORDER BY version_no)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT ticket_key) AS n_tickets,
       avg(wait) / 3.6e9 AS avg_wait_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS move_share
FROM steps
WHERE wait IS NOT NULL
GROUP BY from_status, to_status
