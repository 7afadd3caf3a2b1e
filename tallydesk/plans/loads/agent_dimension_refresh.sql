WITH listings AS (
    SELECT page_id, fetched_at, generate_subscripts(entries, 1) AS n, unnest(entries) AS entry
    FROM (SELECT *, json_extract(${body_as_json}, '$.UserSummaryList[*]') AS entries
          FROM agent_pages)
),
listed AS (
    SELECT entry ->> '$.Id' AS agent_id, entry ->> '$.Username' AS username, fetched_at
    FROM listings
    WHERE agent_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY agent_id ORDER BY fetched_at DESC, page_id DESC, n DESC) = 1
)
SELECT coalesce(listed.agent_id, agents.agent_id) AS agent_id,
       if(listed.agent_id IS NULL, agents.username, listed.username) AS username,
       timezone('UTC', fetched_at) AS listed_at,
       CASE WHEN agents.agent_id IS NULL THEN 'added'
            WHEN listed.agent_id IS NULL THEN 'unlisted'
            WHEN listed.username IS DISTINCT FROM agents.username THEN 'renamed'
            ELSE 'same' END AS outcome
FROM agents FULL JOIN listed ON listed.agent_id = agents.agent_id
