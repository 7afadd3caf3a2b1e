WITH lists AS (
    SELECT 'queue_pages' AS source, page_id, fetched_at,
           json_extract_string(${body_as_json}, '$.QueueSummaryList[*].Id') AS ids
    FROM queue_pages
    UNION ALL
    SELECT 'agent_pages', page_id, fetched_at,
           json_extract_string(${body_as_json}, '$.UserSummaryList[*].Id')
    FROM agent_pages
),
identified AS (
    SELECT source, page_id, fetched_at, unnest(ids) AS identity FROM lists
    UNION ALL
    SELECT 'issue_pages', page_id, fetched_at, issue ->> '$.key' FROM (${issue_entries})
    UNION ALL
    SELECT 'metric_pages', page_id, fetched_at,
           json_array(epoch_us(hour_start), queue_id, agent_id)::VARCHAR
    FROM (${landed_results})
),
held AS (
    SELECT source, page_id, count(*) AS n
    FROM (SELECT * FROM identified
          WHERE identity IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY source, identity ORDER BY fetched_at DESC, page_id DESC) = 1)
    GROUP BY ALL
)
SELECT source, page_id, coalesce(n, 0) AS current_entries,
       CASE WHEN verdict NOT IN ('ok', 'empty') THEN 'unusable'
            WHEN n > 0 THEN 'kept'
            ELSE 'spent' END AS outcome
FROM (${landed_page_audit}) LEFT JOIN held USING (source, page_id)
