SELECT component, count(*) AS n_tickets, count(transfer_day) AS transferred,
       count(t1_transfer_date) - count(transfer_day) AS unreadable,
       count(*) FILTER (transfer_day < created_day) AS backdated,
       avg(transfer_day - created_day) FILTER (transfer_day >= created_day) AS avg_lag_days
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(t1_transfer_date, '(?s)\d{4}-\d\d-\d\d(T.*)?')
            THEN try_cast(t1_transfer_date[:10] AS DATE)
        WHEN regexp_full_match(t1_transfer_date, '\d\d-[A-Z][a-z]{2}-\d{4}')
            THEN try_strptime(t1_transfer_date, '%d-%b-%Y')::DATE
    END AS transfer_day
    FROM (${local_tickets})
)
GROUP BY component
