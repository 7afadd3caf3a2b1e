SELECT *, row_number() OVER ranking AS row_no,
       sum(n_tickets) OVER ranking / sum(n_tickets) OVER () AS running_share,
       (sum(n_tickets) OVER ranking - n_tickets) * 5 < sum(n_tickets) OVER () * 4 AS in_top_80
FROM (
    SELECT organization, count(*) AS n_tickets, count(*) FILTER (NOT closed) AS unresolved
    FROM (${local_tickets}) WHERE organization IS NOT NULL GROUP BY ALL
)
WINDOW ranking AS (ORDER BY n_tickets DESC, organization)
