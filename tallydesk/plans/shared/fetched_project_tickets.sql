-- The reported project's fetched tickets with local dates, closed flag and time to resolve.
SELECT *,
       timezone('America/New_York', timezone('UTC', created))::DATE AS report_day,
       timezone('America/New_York', timezone('UTC', resolved))::DATE AS resolved_day,
       hour(timezone('America/New_York', timezone('UTC', created))) AS local_hour,
       status_snapshot IS NOT DISTINCT FROM 'Resolved' AS closed,
       epoch_us(resolved) - epoch_us(created) AS ttr_micros
FROM (${fetched_tickets})
WHERE project = '10000'
