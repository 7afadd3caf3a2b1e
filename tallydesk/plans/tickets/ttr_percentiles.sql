SELECT month_start, channel, n_tickets,
       hours[(n_tickets * 50 + 99) // 100] AS p50_hours,
       hours[(n_tickets * 90 + 99) // 100] AS p90_hours,
       hours[(n_tickets * 99 + 99) // 100] AS p99_hours,
       hours[n_tickets] AS max_hours
FROM (
    SELECT date_trunc('month', created_day)::DATE AS month_start, channel, count(*) AS n_tickets,
           list_sort(list(ttr_micros / 3.6e9)) AS hours
    FROM (${local_tickets})
    WHERE closed AND ttr_micros IS NOT NULL
    GROUP BY ALL
)
