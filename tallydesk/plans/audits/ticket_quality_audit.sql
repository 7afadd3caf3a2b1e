SELECT * FROM (
    SELECT ticket_key, unnest([
        CASE WHEN created IS NULL THEN 'no_created' END,
        CASE WHEN project IS NULL THEN 'no_project' END,
        CASE WHEN channel IS NULL THEN 'no_channel' END,
        CASE WHEN assignee IS NULL THEN 'no_assignee' END,
        CASE WHEN status_snapshot IS NULL THEN 'no_status' END,
        CASE WHEN channel NOT IN ('Email', 'Portal', 'Live Chat', 'Phone') THEN 'other_channel' END,
        CASE WHEN resolved < created THEN 'negative_ttr' END,
        CASE WHEN closed AND resolved IS NULL THEN 'status_without_time' END,
        CASE WHEN NOT closed AND resolved IS NOT NULL THEN 'time_without_status' END,
        CASE WHEN NOT closed
              AND regexp_full_match(status_snapshot, ' *[Rr][Ee][Ss][Oo][Ll][Vv][Ee][Dd] *')
             THEN 'status_spelling' END
    ]) AS finding, project
    FROM (${local_tickets})
)
WHERE finding IS NOT NULL
