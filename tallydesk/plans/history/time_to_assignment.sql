SELECT date_trunc('week', timezone('America/New_York', opened))::DATE AS week_start, channel,
       count(*) AS n_tickets, count(wait) AS assigned,
       count(*) FILTER (wait <= 3.6e9) AS within_an_hour, avg(wait) / 3.6e9 AS avg_wait_hours
FROM (
    SELECT first(created ORDER BY version_no) AS opened,
           first(channel ORDER BY version_no) AS channel,
           epoch_us(min(updated) FILTER (assignee IS NOT NULL)) - epoch_us(opened) AS wait
    FROM (${dated_versions})
    WHERE created IS NOT NULL
    GROUP BY ticket_key
)
GROUP BY ALL
