-- The new tickets, each with the three busiest training assignees.
WITH loads AS (
    SELECT assignee, count(*) AS handled FROM tickets
    WHERE assignee IS NOT NULL AND created < ${model_cut} GROUP BY assignee
)
SELECT ticket_key, generate_subscripts(busiest, 1) AS choice_no, assignee,
       unnest(busiest) AS suggested
FROM (
    SELECT *, (SELECT list(assignee ORDER BY handled DESC, assignee)[:3] FROM loads) AS busiest
    FROM tickets WHERE created >= ${model_cut}
)
