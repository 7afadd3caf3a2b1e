SELECT organization, day, total - created + resolved AS started, created, resolved, total,
       max(total) OVER (PARTITION BY organization ORDER BY day) AS peak_total
FROM (
    SELECT *, sum(created - resolved) OVER (PARTITION BY organization ORDER BY day)::BIGINT AS total
    FROM (
        SELECT organization, day, sum(created)::BIGINT AS created, sum(resolved)::BIGINT AS resolved
        FROM (${ticket_flow_events}) WHERE organization IS NOT NULL GROUP BY ALL
    )
)
