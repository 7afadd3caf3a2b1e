WITH delivered AS (
    SELECT contact_id, count(*) AS copies,
           timezone('America/New_York', queued_at)::DATE AS queued_day,
           timezone('America/New_York', exported_at)::DATE AS exported_day,
           floor((epoch_us(exported_at) - epoch_us(queued_at)) / 1e6)::BIGINT AS delay
    FROM contacts WHERE queued_at IS NOT NULL GROUP BY ALL
)
SELECT queued_day, count(*) AS contacts, sum(copies - 1)::BIGINT AS repeats,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_delay,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay,
       max(delay) AS max_delay,
       count(*) FILTER (exported_day > queued_day) AS after_midnight
FROM delivered
GROUP BY queued_day
