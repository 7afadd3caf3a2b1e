SELECT report, n_rows, coalesce(total, 0)::BIGINT AS total
FROM (
    SELECT 'backlog_ledger' AS report, count(*) AS n_rows, arg_max(total, day) AS total
    FROM (${backlog_ledger})
    UNION ALL
    SELECT 'contacts_by_queue', count(*), sum(contacts_queued)
    FROM (${contacts_by_queue}) WHERE report_day = '2023-08-31'
    UNION ALL
    SELECT 'agent_scorecard', count(*), sum(tickets_created)
    FROM (${agent_scorecard}) WHERE report_day = '2023-08-31'
    UNION ALL
    SELECT 'unresolved_by_channel', count(*), sum(unresolved_count)
    FROM (${unresolved_by_channel}) WHERE report_day = '2023-08-31'
    UNION ALL
    SELECT 'hourly_channel_volume', greatest(count(*), 1), sum(list_sum([*COLUMNS('^\d')]))
    FROM (${hourly_channel_volume}) WHERE report_day = '2023-08-31'
    UNION ALL
    SELECT 'unresolved_details', count(*), count(ttr_hours)
    FROM (${unresolved_details}) WHERE report_day = '2023-08-31'
)
