SELECT queue_id, day, count(*) AS contacts, max(in_span) AS peak_contacts,
       first(queued_utc ORDER BY in_span DESC, queued_utc) AS peak_end
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY queue_id ORDER BY epoch_us(queued_at) RANGE 3599999999 PRECEDING) AS in_span
    FROM (${queued_contacts})
)
GROUP BY ALL
