SELECT report_day, ticket_key, channel, created, updated, resolved, assignee, t1_transfer_date,
       status_snapshot, organization, component, ttr_micros / 3.6e9 AS ttr_hours
FROM (${fetched_project_tickets})
WHERE report_day IS NOT NULL AND NOT closed
