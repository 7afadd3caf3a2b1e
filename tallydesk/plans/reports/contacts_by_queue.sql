SELECT *, row_number() OVER (
    PARTITION BY report_day ORDER BY contacts_queued DESC, queue_name)::INTEGER AS row_no
FROM (
    SELECT report_day, queue_name, trunc(sum(figure))::BIGINT AS contacts_queued
    FROM (${fetched_figures})
    WHERE queue_name IS NOT NULL
    GROUP BY ALL
)
