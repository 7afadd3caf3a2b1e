WITH RECURSIVE links AS MATERIALIZED (
    SELECT own.ticket_key, earlier.ticket_key AS previous_key
    FROM tickets AS own
    LEFT JOIN tickets AS earlier
        ON earlier.organization = own.organization AND earlier.component = own.component
       AND earlier.created < own.created AND earlier.resolved <= own.created
       AND epoch_us(earlier.resolved) >= epoch_us(own.created) - 168 * 3600000000
    WHERE own.organization IS NOT NULL AND own.component IS NOT NULL AND own.created IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY own.ticket_key ORDER BY earlier.resolved DESC, earlier.ticket_key) = 1
),
chains AS (
    SELECT *, ticket_key AS root_key, 0::BIGINT AS depth FROM links WHERE previous_key IS NULL
    UNION ALL
    SELECT links.*, root_key, depth + 1
    FROM links JOIN chains ON links.previous_key = chains.ticket_key
)
SELECT * FROM chains
