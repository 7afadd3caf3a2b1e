SELECT project, day, count(*) AS open_tickets,
       count(*) FILTER (day = created_day) AS age_0,
       count(*) FILTER (day - created_day BETWEEN 1 AND 6) AS age_1_6,
       count(*) FILTER (day - created_day BETWEEN 7 AND 29) AS age_7_29,
       count(*) FILTER (day - created_day >= 30) AS age_30_up,
       max(day - created_day)::INTEGER AS oldest_days
FROM (${history_days})
JOIN (${local_tickets}) ON created_day <= day AND coalesce(resolved_day, 'infinity') > day
GROUP BY ALL
