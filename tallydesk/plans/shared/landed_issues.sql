-- Every landed issue as ticket columns, with times in UTC.
SELECT page_id, issue_no, fetched_at,
       issue ->> '$.key' AS ticket_key,
       issue ->> '$.fields.customfield_10035.value' AS channel,
       times[1] AS created,
       times[2] AS updated,
       times[3] AS resolved,
       issue ->> '$.fields.assignee.displayName' AS assignee,
       issue ->> '$.fields.customfield_10300' AS t1_transfer_date,
       issue ->> '$.fields.status.name' AS status_snapshot,
       issue ->> '$.fields.customfield_10002[0].name' AS organization,
       issue ->> '$.fields.components[0].name' AS component,
       issue ->> '$.fields.project.id' AS project
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d:?\d\d)')
             THEN timezone('UTC', try_cast(written AS TIMESTAMPTZ)) END
        FOR written IN json_extract_string(
            issue, ['$.fields.created', '$.fields.updated', '$.fields.resolutiondate'])
    ] AS times
    FROM (${issue_entries})
)
