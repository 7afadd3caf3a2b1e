SELECT * EXCLUDE (fetched),
       CASE WHEN count(*) OVER (PARTITION BY ticket_key) = 1
            THEN if(fetched, 'inserted', 'untouched')
            ELSE if(fetched, 'replaced', 'kept') END AS outcome
FROM (
    SELECT * REPLACE (${ticket_times_in_utc}), false AS fetched FROM tickets
    UNION ALL
    SELECT * EXCLUDE (page_id), true FROM (${fetched_tickets})
)
QUALIFY row_number() OVER (PARTITION BY ticket_key ORDER BY updated DESC NULLS LAST, fetched) = 1
