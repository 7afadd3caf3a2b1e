-- The hours of the forecast week, which is on winter time, each with its queue's mean hour.
SELECT queue_id, day + to_hours(local_hour + 5) AS hour_start, contacts AS actual,
       avg(contacts) FILTER (day < '2023-11-06') OVER (PARTITION BY queue_id) AS forecast
FROM (${history_clock_hours})
QUALIFY day >= '2023-11-06'
