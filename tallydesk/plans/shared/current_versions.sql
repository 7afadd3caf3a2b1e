-- Each ticket's latest version in the change feed, with its local dates.
SELECT *,
       timezone('America/New_York', created)::DATE AS created_day,
       timezone('America/New_York', resolved)::DATE AS resolved_day
FROM ticket_updates
QUALIFY row_number() OVER (
    PARTITION BY ticket_key ORDER BY updated DESC NULLS LAST, update_id DESC) = 1
