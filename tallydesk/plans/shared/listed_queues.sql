-- The queues whose last listing calls them standard.
SELECT entry ->> '$.Id' AS queue_id, entry ->> '$.Name' AS queue_name
FROM (
    SELECT page_id, fetched_at, generate_subscripts(entries, 1) AS n, unnest(entries) AS entry
    FROM (SELECT *, json_extract(${body_as_json}, '$.QueueSummaryList[*]') AS entries
          FROM queue_pages)
)
WHERE (entry ->> '$.Id') IS NOT NULL
QUALIFY (entry ->> '$.QueueType') = 'STANDARD' AND row_number() OVER (
    PARTITION BY entry ->> '$.Id' ORDER BY fetched_at DESC, page_id DESC, n DESC) = 1
