WITH landed AS (
    SELECT 'queue_pages' AS source, page_id, 200 AS http_status, body, 'QueueSummaryList' AS member
    FROM queue_pages
    UNION ALL SELECT 'agent_pages', page_id, 200, body, 'UserSummaryList' FROM agent_pages
    UNION ALL SELECT 'metric_pages', page_id, 200, body, 'MetricResults' FROM metric_pages
    UNION ALL SELECT 'issue_pages', page_id, http_status, body, 'issues' FROM issue_pages
),
parsed AS (SELECT *, ${body_as_json} AS reply, json_extract(reply, member) AS listed FROM landed)
SELECT source, page_id,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(listed) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
            WHEN json_array_length(listed) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict IN ('ok', 'empty') THEN json_array_length(listed)::INTEGER END AS entries
FROM parsed
