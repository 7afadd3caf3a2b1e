-- One row each time a ticket passed from one assignee to another.
SELECT lag(assignee) OVER (PARTITION BY ticket_key ORDER BY version_no) AS giver,
       assignee AS receiver
FROM (${dated_versions})
WHERE assignee IS NOT NULL
QUALIFY giver <> receiver
