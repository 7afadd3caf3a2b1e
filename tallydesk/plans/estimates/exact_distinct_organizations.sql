SELECT grain, date_trunc(grain, created_day)::DATE AS period_start, channel,
       count(*) AS n_tickets, count(DISTINCT organization) AS organizations
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM (${local_tickets}))
WHERE created IS NOT NULL AND organization IS NOT NULL
GROUP BY ALL
