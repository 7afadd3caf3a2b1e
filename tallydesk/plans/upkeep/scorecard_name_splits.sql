WITH named AS (
    SELECT created_day AS report_day, canonical AS assignee, spelling, closed, ttr_micros
    FROM (${local_tickets}) stored
    JOIN (${name_spellings_merge}) spelled ON kind = 'assignee' AND spelling = stored.assignee
    WHERE project = '10000' AND created IS NOT NULL
), scored AS (
    SELECT report_day, assignee, spelling, ${close_rate_columns}
    FROM named
    GROUP BY report_day, assignee, ROLLUP (spelling)
), banded AS (
    SELECT *,
           CASE WHEN close_pct >= 90 THEN 'green' WHEN close_pct >= 75 THEN 'amber' ELSE 'red' END
               AS band
    FROM scored
)
SELECT report_day, assignee, shown.spelling, shown.tickets_created, shown.close_pct, shown.band,
       whole.tickets_created AS merged_tickets,
       whole.close_pct AS merged_close_pct,
       whole.band AS merged_band
FROM banded shown JOIN banded whole USING (report_day, assignee)
WHERE whole.spelling IS NULL AND shown.tickets_created < whole.tickets_created
