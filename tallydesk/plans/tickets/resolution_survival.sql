WITH lifetimes AS (
    SELECT channel, resolved < as_of AS has_ended,
           (epoch_us(if(has_ended, resolved, as_of)) - epoch_us(created)) // 3600000000 AS age_hours
    FROM (SELECT *, TIMESTAMPTZ '2023-11-13 00:00:00-05' AS as_of FROM tickets)
    WHERE created < as_of AND (resolved < created) IS NOT TRUE
),
steps AS (
    SELECT channel, age_hours,
           (SELECT count(*) FROM lifetimes AS other
            WHERE other.channel IS NOT DISTINCT FROM own.channel
              AND other.age_hours >= own.age_hours) AS at_risk,
           count(*) AS ended
    FROM lifetimes AS own WHERE has_ended GROUP BY channel, age_hours
)
SELECT *, product((at_risk - ended) / at_risk) OVER (PARTITION BY channel ORDER BY age_hours)
           AS still_open
FROM steps
