count(*) AS tickets_created,
count(*) FILTER (closed) AS tickets_closed,
round_even(
    (sum(ttr_micros) FILTER (closed))::DOUBLE / count(ttr_micros) FILTER (closed) / 3.6e9 * 100, 0
) / 100 AS avg_ttr_hours,
round_even(count(*) FILTER (closed) / count(*) * 100 * 100, 0) / 100 AS close_pct
