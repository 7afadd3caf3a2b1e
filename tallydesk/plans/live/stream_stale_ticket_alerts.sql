SELECT ticket_key, assignee, status_snapshot, timezone('UTC', updated) + INTERVAL 72 HOUR AS due_at
FROM (${current_versions})
WHERE status_snapshot IS DISTINCT FROM 'Resolved'
  AND due_at <= (SELECT timezone('UTC', max(received_at)) FROM ticket_updates)
