WITH listed AS (
    SELECT 'tickets' AS source, ticket_key, [organization] AS names FROM tickets
    UNION ALL SELECT 'ticket_updates', ticket_key, [organization] FROM ticket_updates
    UNION ALL
    SELECT 'issue_pages', issue ->> '$.key',
           json_extract_string(issue, '$.fields.customfield_10002[*].name')
    FROM (${issue_entries})
),
records AS (
    SELECT source, ticket_key,
           coalesce(list_has_any([trim(lower(nfc_normalize(name)), ' ') FOR name IN names],
                                 ['vrelloskan group', 'aazel resellers']), false) AS naming
    FROM listed
)
SELECT source, ticket_key,
       count(*) AS n_before,
       count(*) FILTER (naming) AS n_naming,
       count(*) FILTER (NOT naming AND doomed IS NULL) AS n_after
FROM records
LEFT JOIN (SELECT DISTINCT ticket_key, true AS doomed FROM records WHERE naming) USING (ticket_key)
GROUP BY ALL
