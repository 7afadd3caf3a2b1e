-- The distinct versions that have a time, numbered within their ticket.
SELECT *, row_number() OVER (PARTITION BY ticket_key ORDER BY updated, update_id) AS version_no
FROM (SELECT DISTINCT * FROM ticket_updates WHERE updated IS NOT NULL)
