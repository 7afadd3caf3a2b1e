SELECT report_day, local_hour, trunc(sum(figure))::BIGINT AS volume
FROM (${named_figures})
WHERE NOT ${is_excluded_queue}
GROUP BY ALL
