SELECT feed.ticket_key,
       CASE WHEN kept.ticket_key IS NULL THEN 'not_stored'
            WHEN closed AND feed.status_snapshot IS DISTINCT FROM 'Resolved' THEN 'reopened_since'
            WHEN NOT closed AND feed.status_snapshot = 'Resolved' THEN 'closed_since'
            ELSE 'changed_since' END AS finding,
       timezone('UTC', kept.updated) AS stored_updated,
       timezone('UTC', feed.updated) AS updated
FROM (${current_versions}) AS feed
LEFT JOIN (${local_tickets}) AS kept ON kept.ticket_key = feed.ticket_key
WHERE kept.ticket_key IS NULL OR feed.updated > coalesce(kept.updated, '-infinity')
