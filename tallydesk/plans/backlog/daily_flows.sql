SELECT project, day, strftime(day, '%d-%b-%Y') AS day_label,
       sum(created)::BIGINT AS created, sum(resolved)::BIGINT AS resolved
FROM (${ticket_flow_events})
GROUP BY ALL
