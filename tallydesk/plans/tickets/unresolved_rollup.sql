SELECT (3 - grouping(project) - grouping(channel) - grouping(component))::INTEGER AS depth,
       project, channel, component,
       count(*) AS n_tickets,
       count(*) FILTER (NOT closed) AS unresolved,
       count(DISTINCT organization) FILTER (NOT closed) AS organizations
FROM (${local_tickets})
GROUP BY ROLLUP (project, channel, component)
HAVING count(*) > 0
