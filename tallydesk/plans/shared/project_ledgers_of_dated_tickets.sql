-- Every listed project's ledger over the tickets of a table expression named dated_tickets.
SELECT project, day, total - created + resolved AS started, created, resolved, total
FROM (
    SELECT *, (opening + sum(created - resolved) OVER (PARTITION BY project ORDER BY day))::BIGINT
               AS total
    FROM (
        SELECT *,
               (SELECT count(*) FROM dated_tickets AS t
                WHERE t.project = days.project AND created_day = day) AS created,
               (SELECT count(*) FROM dated_tickets AS t
                WHERE t.project = days.project AND resolved_day = day) AS resolved
        FROM (SELECT *, DATE '2023-08-18' + unnest(range(87))::INTEGER AS day
              FROM backlog_openings) AS days
    )
)
