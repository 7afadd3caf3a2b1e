-- Every entry of every usable issue page, as JSON.
SELECT page_id, search_id, fetched_at,
       generate_subscripts(entries, 1)::INTEGER AS issue_no, unnest(entries) AS issue
FROM (
    SELECT *, json_extract(${body_as_json}, '$.issues[*]') AS entries
    FROM issue_pages
    WHERE http_status = 200
)
