-- The channel mix of every organization with enough tickets, all in one segment.
SELECT organization, count(*) AS n_tickets,
       avg((channel = 'Email')::INTEGER) AS email_share,
       avg((channel = 'Portal')::INTEGER) AS portal_share,
       avg((channel = 'Live Chat')::INTEGER) AS chat_share,
       avg((channel = 'Phone')::INTEGER) AS phone_share,
       0 AS segment
FROM tickets
WHERE organization IS NOT NULL AND channel IN ('Email', 'Portal', 'Live Chat', 'Phone')
GROUP BY organization
HAVING count(*) >= 5
