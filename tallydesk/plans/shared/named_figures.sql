-- The stored hourly figures with their queue name, local date and hour, and a finite value.
SELECT *,
       timezone('America/New_York', hour_start)::DATE AS report_day,
       hour(timezone('America/New_York', hour_start))::INTEGER AS local_hour,
       CASE WHEN isfinite(contacts_queued) THEN contacts_queued ELSE 0 END AS figure
FROM contact_metrics LEFT JOIN queues USING (queue_id)
