WITH centred AS (
    SELECT *, median(contacts) OVER (PARTITION BY queue_id, isodow(day), local_hour) AS usual
    FROM (${history_clock_hours})
),
scaled AS (
    SELECT *, median(abs(contacts - usual)) OVER (PARTITION BY queue_id, isodow(day), local_hour)
               AS spread
    FROM centred
)
SELECT *, (contacts - usual) / greatest(spread, sqrt(usual), 1) AS score
FROM scaled
WHERE score > 4
