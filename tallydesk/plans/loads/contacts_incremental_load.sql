SELECT timezone('America/New_York', queued_at)::DATE AS queued_day,
       count(*) FILTER (complete) AS loaded,
       count(*) FILTER (NOT complete) AS quarantined,
       count(*) FILTER (complete AND exported_at < '2023-10-02 00:00:00-04') AS first_batch
FROM (SELECT DISTINCT *, queued_at IS NOT NULL AND queue_id IS NOT NULL AS complete FROM contacts)
GROUP BY ALL
