WITH gaps AS (
    SELECT *, epoch_us(created) - epoch_us(lag(created) OVER (
        PARTITION BY organization, component ORDER BY created, ticket_key)) AS gap
    FROM tickets
    WHERE organization IS NOT NULL AND component IS NOT NULL AND created IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (gap > 1800e6) OVER (
        PARTITION BY organization, component ORDER BY created, ticket_key) AS run
    FROM gaps
)
SELECT organization, component,
       timezone('UTC', min(created)) AS first_created,
       timezone('UTC', max(created)) AS last_created,
       first(ticket_key ORDER BY created, ticket_key) AS first_ticket,
       count(*) AS n_tickets, count(DISTINCT channel) AS channels
FROM runs
GROUP BY organization, component, run
HAVING count(*) >= 3
