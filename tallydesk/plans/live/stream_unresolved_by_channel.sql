SELECT project, channel, count(*) AS unresolved_count, count(*) - count(assignee) AS unassigned,
       timezone('UTC', min(created)) AS oldest_created
FROM (${current_versions})
WHERE channel IS NOT NULL AND status_snapshot IS DISTINCT FROM 'Resolved'
GROUP BY ALL
