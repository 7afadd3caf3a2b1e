SELECT report_day,
       count(ticket_key) AS cohort,
       count(ticket_key) FILTER (assignee IS NULL) AS unassigned,
       count(ticket_key) FILTER (NOT closed) AS unresolved,
       count(ticket_key) FILTER (NOT closed AND channel IS NULL) AS unresolved_no_channel,
       count(ticket_key) FILTER (coalesce(channel, '') NOT IN ('Email', 'Portal', 'Live Chat'))
           AS outside_matrix,
       coalesce(sum(figure) FILTER (left_out), 0) AS phone_excluded,
       coalesce(sum(figure) FILTER (queue_name IS NULL), 0) AS phone_unnamed,
       coalesce(sum(figure) FILTER (queue_name IS NOT NULL AND NOT left_out), 0) AS phone_named
FROM (
    SELECT *, created_day AS report_day FROM (${local_tickets})
    WHERE project = '10000' AND created IS NOT NULL
    UNION ALL BY NAME
    SELECT *, ${is_excluded_queue} AS left_out FROM (${named_figures})
)
GROUP BY ALL
