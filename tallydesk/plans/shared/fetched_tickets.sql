-- The last fetched state of every issue that has a key.
SELECT * EXCLUDE (page_id, issue_no, fetched_at), page_id
FROM (${landed_issues})
WHERE ticket_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticket_key ORDER BY fetched_at DESC, page_id DESC, issue_no DESC) = 1
