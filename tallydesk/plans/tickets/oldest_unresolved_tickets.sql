SELECT assignee,
       row_number() OVER (PARTITION BY assignee ORDER BY created, ticket_key)::INTEGER AS row_no,
       ticket_key,
       (epoch_us(TIMESTAMPTZ '2023-11-13 00:00:00-05') - epoch_us(created)) / 3.6e9 AS age_hours,
       count(*) OVER (PARTITION BY assignee) AS waiting
FROM (${local_tickets})
WHERE NOT closed AND created < '2023-11-13 00:00:00-05'
QUALIFY row_no <= 5
