SELECT ticket_key, created_day AS report_day, local_hour, ${day_part_of_hour} AS day_part,
       closed AS is_resolved, ttr_micros / 3.6e9 AS ttr_hours
FROM (${local_tickets})
