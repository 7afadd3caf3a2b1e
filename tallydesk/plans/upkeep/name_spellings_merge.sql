WITH counted AS (
    SELECT kind, spelling, count(*) AS n_tickets
    FROM (SELECT 'assignee' AS kind, assignee AS spelling FROM tickets
          UNION ALL SELECT 'organization', organization FROM tickets)
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT kind, spelling,
       first_value(spelling) OVER (same_name ORDER BY n_tickets DESC, spelling) AS canonical,
       n_tickets,
       count(*) OVER same_name AS spellings,
       (sum(n_tickets) OVER same_name)::BIGINT AS name_tickets
FROM counted
WINDOW same_name AS (
    PARTITION BY kind,
                 trim(regexp_replace(lower(nfc_normalize(spelling)), '[ \t\r\n]+', ' ', 'g'), ' '))
