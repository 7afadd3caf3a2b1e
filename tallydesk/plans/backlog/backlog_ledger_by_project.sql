WITH dated_tickets AS (${local_tickets})
${project_ledgers_of_dated_tickets}
