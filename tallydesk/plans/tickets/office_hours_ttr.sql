WITH lived_days AS (
    SELECT *, unnest(generate_series(created_day, resolved_day, INTERVAL 1 DAY)) AS day
    FROM (${local_tickets})
    WHERE closed AND resolved >= created
),
office_time AS (
    SELECT ticket_key, created_day, channel, ttr_micros,
           sum(if(isodow(day) > 5, 0, greatest(0,
               epoch_us(least(timezone('America/New_York', resolved), day + INTERVAL 19 HOUR))
               - epoch_us(greatest(timezone('America/New_York', created), day + INTERVAL 7 HOUR))
           ))) AS worked
    FROM lived_days
    GROUP BY ALL
)
SELECT date_trunc('month', created_day)::DATE AS month_start, channel, count(*) AS n_tickets,
       avg(ttr_micros) / 3.6e9 AS avg_hours, avg(worked) / 3.6e9 AS avg_office_hours,
       count(*) FILTER (worked <= 12 * 3.6e9) AS within_office_day
FROM office_time
GROUP BY ALL
