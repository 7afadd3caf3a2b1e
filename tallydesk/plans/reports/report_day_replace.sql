WITH touched AS (
    SELECT timezone('America/New_York', created)::DATE
    FROM ticket_updates
    WHERE ticket_key IN (
        SELECT ticket_key FROM ticket_updates WHERE received_at >= '2023-11-01 00:00:00-04')
)
SELECT created_day AS report_day, ticket_key, channel, assignee, status_snapshot,
       CASE WHEN created_day IN (SELECT * FROM touched) THEN 2 ELSE 1 END AS run_no
FROM (${current_versions})
WHERE project = '10000' AND created IS NOT NULL AND status_snapshot IS DISTINCT FROM 'Resolved'
