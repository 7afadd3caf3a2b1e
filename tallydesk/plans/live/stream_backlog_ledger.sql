WITH dated_tickets AS (${current_versions})
${project_ledgers_of_dated_tickets}
