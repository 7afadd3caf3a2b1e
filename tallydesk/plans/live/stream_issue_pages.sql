SELECT * FROM (${fetched_tickets})
