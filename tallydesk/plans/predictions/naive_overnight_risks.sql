-- The held-out tickets, each with the share of training tickets that stayed open.
WITH outcomes AS (
    SELECT *, coalesce(resolved_day > created_day, true) AS stayed_open FROM (${local_tickets})
)
SELECT ticket_key, stayed_open,
       (SELECT avg(stayed_open::INTEGER) FROM outcomes WHERE created < ${model_cut}) AS risk
FROM outcomes
WHERE created >= ${model_cut}
