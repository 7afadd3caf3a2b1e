-- Every result of every usable metric page.
SELECT page_id, result_no, fetched_at, hour_start,
       entry ->> '$.Dimensions.QUEUE' AS queue_id,
       entry ->> '$.Dimensions.AGENT' AS agent_id,
       try_cast(entry ->> '$.Collections[0].Value' AS DOUBLE) AS contacts_queued
FROM (
    SELECT page_id, fetched_at, hour_start,
           generate_subscripts(entries, 1)::INTEGER AS result_no, unnest(entries) AS entry
    FROM (SELECT *, json_extract(${body_as_json}, '$.MetricResults[*]') AS entries
          FROM metric_pages)
)
