SELECT *,
       close_pct || '%' AS close_pct_label,
       CASE WHEN close_pct >= 90 THEN 'green' WHEN close_pct >= 75 THEN 'amber' ELSE 'red' END
           AS band,
       row_number() OVER (PARTITION BY report_day ORDER BY close_pct DESC, assignee)::INTEGER
           AS row_no
FROM (
    SELECT report_day, assignee, ${close_rate_columns}
    FROM (${fetched_project_tickets})
    WHERE report_day IS NOT NULL AND assignee IS NOT NULL
    GROUP BY report_day, assignee
)
