WITH s AS (
    SELECT * FROM customer_app_sessions
    QUALIFY row_number() OVER (PARTITION BY session_id) = 1
)
SELECT customer_id, CAST(session_start AS DATE) AS session_date, count(*) AS sessions,
       CAST(coalesce(sum(floor(epoch_us(session_end - session_start) / 1000000.0))
                     FILTER (WHERE session_end >= session_start), 0) AS BIGINT) AS total_seconds,
       count(*) FILTER (WHERE session_end IS NULL OR session_end < session_start) AS bad_sessions,
       count(DISTINCT device_type) AS devices
FROM s WHERE customer_id IS NOT NULL GROUP BY 1, 2
