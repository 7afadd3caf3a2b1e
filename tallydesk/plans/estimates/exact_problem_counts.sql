SELECT organization, component, count(*) AS pair_tickets, sum(count(*)) OVER () AS n_tickets
FROM tickets
WHERE organization IS NOT NULL AND component IS NOT NULL
GROUP BY organization, component
