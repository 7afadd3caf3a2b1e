-- The assignee, kind and logarithmic time to resolve of every ticket in the case-mix fit.
SELECT assignee, (channel, component) AS kind, ln(1 + ttr_micros / 3.6e9) AS y
FROM (${local_tickets})
WHERE closed AND assignee IS NOT NULL AND ttr_micros >= 0
