WITH fetched AS MATERIALIZED (${fetched_project_tickets}),
flows AS (
    SELECT day,
           (SELECT count(*) FROM fetched WHERE report_day = day) AS created,
           (SELECT count(*) FROM fetched WHERE resolved_day = day) AS resolved
    FROM (SELECT DATE '2023-08-18' + n::INTEGER AS day FROM range(15) AS offsets(n))
)
SELECT day, total - created + resolved AS started, created, resolved, total
FROM (SELECT *, (3286 + sum(created - resolved) OVER (ORDER BY day))::BIGINT AS total FROM flows)
