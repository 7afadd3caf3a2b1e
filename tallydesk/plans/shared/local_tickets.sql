-- The stored tickets with their local dates, closed flag and time to resolve.
SELECT *,
       timezone('America/New_York', created)::DATE AS created_day,
       timezone('America/New_York', resolved)::DATE AS resolved_day,
       hour(timezone('America/New_York', created))::INTEGER AS local_hour,
       status_snapshot IS NOT DISTINCT FROM 'Resolved' AS closed,
       epoch_us(resolved) - epoch_us(created) AS ttr_micros
FROM tickets
