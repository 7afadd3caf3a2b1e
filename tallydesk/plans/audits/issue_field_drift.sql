SELECT field.key AS field_name,
       CASE WHEN field.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(field.type)
            WHEN field.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
       count(*) AS occurrences,
       timezone('UTC', min(fetched_at)) AS first_seen,
       timezone('UTC', max(fetched_at)) AS last_seen,
       field.key IN (
           'project', 'created', 'updated', 'resolutiondate', 'status', 'assignee', 'components',
           'customfield_10002', 'customfield_10035', 'customfield_10300') AS declared
FROM (${issue_entries}), LATERAL json_each(issue, '$.fields') AS field
WHERE json_type(issue, '$.fields') = 'OBJECT'
GROUP BY ALL
