SELECT status_snapshot, day, count(*) AS n_tickets
FROM (
    SELECT status_snapshot, day
    FROM (${dated_versions})
    JOIN (${history_days}) ON timezone('America/New_York', updated)::DATE <= day
    QUALIFY version_no = max(version_no) OVER (PARTITION BY ticket_key, day)
)
GROUP BY ALL
