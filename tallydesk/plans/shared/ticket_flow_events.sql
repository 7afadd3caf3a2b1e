-- One row for the creation and one for the resolution of each stored ticket.
SELECT project, organization, created_day AS day, 1 AS created, 0 AS resolved
FROM (${local_tickets}) WHERE created_day IS NOT NULL
UNION ALL
SELECT project, organization, resolved_day, 0, 1
FROM (${local_tickets}) WHERE resolved_day IS NOT NULL
