SELECT queue_id, isodow(day)::INTEGER AS week_day, local_hour, avg(contacts) AS avg_contacts,
       max(contacts) AS max_contacts, (count(*) FILTER (contacts = 0))::INTEGER AS idle_days
FROM (${history_clock_hours})
GROUP BY ALL
