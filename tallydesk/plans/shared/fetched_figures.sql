-- The fetched figures outside the excluded queues, with queue name, local date and hour.
SELECT queue_name,
       timezone('America/New_York', hour_start)::DATE AS report_day,
       hour(timezone('America/New_York', hour_start)) AS local_hour,
       CASE WHEN isfinite(contacts_queued) THEN contacts_queued ELSE 0 END AS figure
FROM (${fetched_metrics}) LEFT JOIN (${listed_queues}) USING (queue_id)
WHERE NOT ${is_excluded_queue}
