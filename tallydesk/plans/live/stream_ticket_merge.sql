SELECT * REPLACE (${ticket_times_in_utc})
FROM (SELECT * FROM tickets UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM ticket_updates)
QUALIFY row_number() OVER (
    PARTITION BY ticket_key ORDER BY updated DESC NULLS LAST, update_id DESC NULLS LAST) = 1
