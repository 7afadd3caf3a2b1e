WITH holdings AS (
    SELECT assignee, ticket_key, updated AS since,
           coalesce(lead(updated) OVER (PARTITION BY ticket_key ORDER BY version_no), 'infinity')
               AS until
    FROM (${dated_versions})
    QUALIFY assignee IS NOT NULL AND resolved IS NULL AND until > since
),
loads AS (
    SELECT moments.assignee, moments.since, count(*) AS held
    FROM (SELECT DISTINCT assignee, since FROM holdings) AS moments
    JOIN holdings ON holdings.assignee = moments.assignee
        AND holdings.since <= moments.since AND moments.since < holdings.until
    GROUP BY ALL
)
SELECT assignee,
       (SELECT count(DISTINCT ticket_key) FROM holdings WHERE holdings.assignee = loads.assignee)
           AS tickets_held,
       held AS peak_open, timezone('UTC', since) AS peak_at
FROM loads
QUALIFY row_number() OVER (PARTITION BY assignee ORDER BY held DESC, since) = 1
