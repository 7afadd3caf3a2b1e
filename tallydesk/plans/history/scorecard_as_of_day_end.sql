WITH at_day_end AS (
    SELECT *, timezone('America/New_York', created)::DATE AS report_day
    FROM (${dated_versions})
    WHERE timezone('America/New_York', updated)::DATE <= report_day
    QUALIFY version_no = max(version_no) OVER (PARTITION BY ticket_key)
)
SELECT report_day, at_day_end.assignee, count(*) AS tickets_created,
       count(*) FILTER (at_day_end.status_snapshot = 'Resolved') AS closed_then,
       count(*) FILTER (today.status_snapshot = 'Resolved') AS closed_now,
       count(*) FILTER (today.assignee IS DISTINCT FROM at_day_end.assignee) AS reassigned
FROM at_day_end JOIN (${current_versions}) AS today USING (ticket_key)
WHERE at_day_end.project = '10000' AND at_day_end.assignee IS NOT NULL
GROUP BY ALL
