-- The tickets that the quality sample draws from, with their group's size and their place in it.
SELECT ticket_key, assignee, date_trunc('month', resolved_day)::DATE AS month_start,
       count(*) OVER own AS candidates,
       row_number() OVER (own ORDER BY resolved, ticket_key) AS place
FROM (${local_tickets})
WHERE closed AND assignee IS NOT NULL AND resolved IS NOT NULL
WINDOW own AS (PARTITION BY assignee, month_start)
