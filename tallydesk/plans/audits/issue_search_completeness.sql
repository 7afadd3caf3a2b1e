WITH judged AS (
    SELECT *, (${body_as_json} ->> '$.total')::BIGINT AS total,
           http_status = 200 AND json_type(${body_as_json}, '$.issues') = 'ARRAY' AS usable
    FROM issue_pages
),
searches AS (
    SELECT search_id, count(*) AS pages, count(*) FILTER (usable) AS usable_pages,
           last(total ORDER BY fetched_at, page_id) FILTER (usable) AS reported_total
    FROM judged GROUP BY search_id
)
SELECT search_id, pages, usable_pages, reported_total,
       count(DISTINCT issue ->> '$.key') AS distinct_issues,
       count(issue ->> '$.key') - distinct_issues AS repeated_issues,
       CASE WHEN distinct_issues = reported_total THEN 'complete'
            WHEN distinct_issues < reported_total THEN 'short'
            WHEN distinct_issues > reported_total THEN 'over'
            ELSE 'failed' END AS verdict
FROM searches LEFT JOIN (${issue_entries}) USING (search_id)
GROUP BY search_id, pages, usable_pages, reported_total
