-- All times to resolve of each project and component, once per reported percentile.
SELECT project, component, unnest([50, 90, 99]) AS pct, list_sort(list(ttr_micros / 3.6e9)) AS hours
FROM (${local_tickets})
WHERE closed AND ttr_micros IS NOT NULL
GROUP BY project, component
