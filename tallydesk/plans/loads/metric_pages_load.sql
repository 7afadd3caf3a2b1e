SELECT * EXCLUDE (fetched_at) REPLACE (timezone('UTC', hour_start) AS hour_start)
FROM (${landed_results})
