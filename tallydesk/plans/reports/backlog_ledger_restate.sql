WITH known_now AS (SELECT * FROM (${current_versions}) WHERE project = '10000'),
known_then AS (
    SELECT timezone('America/New_York', created)::DATE AS created_day,
           timezone('America/New_York', resolved)::DATE AS resolved_day
    FROM ticket_updates
    WHERE received_at < '2023-09-01 00:00:00-04'
    QUALIFY project = '10000' AND row_number() OVER (
        PARTITION BY ticket_key ORDER BY updated DESC NULLS LAST, update_id DESC) = 1
),
days AS (SELECT DATE '2023-08-18' AS opened, opened + n::INTEGER AS day FROM range(17) AS r(n))
SELECT *, total - first_total AS shift
FROM (
    SELECT day,
           (SELECT count(*) FROM known_now WHERE created_day = day) AS created,
           (SELECT count(*) FROM known_now WHERE resolved_day = day) AS resolved,
           3286 + (SELECT count(*) FROM known_now WHERE created_day BETWEEN opened AND day)
                - (SELECT count(*) FROM known_now WHERE resolved_day BETWEEN opened AND day)
               AS total,
           CASE WHEN day <= '2023-09-01' THEN
               3286 + (SELECT count(*) FROM known_then WHERE created_day BETWEEN opened AND day)
                    - (SELECT count(*) FROM known_then WHERE resolved_day BETWEEN opened AND day)
           END AS first_total
    FROM days
)
