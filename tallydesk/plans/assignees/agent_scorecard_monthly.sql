SELECT *,
       CASE WHEN close_pct >= 90 THEN 'green' WHEN close_pct >= 75 THEN 'amber' ELSE 'red' END
           AS band,
       rank() OVER (PARTITION BY project, month_start ORDER BY close_pct DESC)::INTEGER
           AS close_rank
FROM (
    SELECT project, date_trunc('month', created_day)::DATE AS month_start, assignee,
           ${close_rate_columns}
    FROM (${local_tickets})
    WHERE project IS NOT NULL AND created IS NOT NULL AND assignee IS NOT NULL
    GROUP BY ALL
)
