WITH ev AS (
    SELECT * FROM order_status_logs WHERE status_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id) = 1
)
SELECT order_id, arg_max(status, (status_datetime, log_id)) AS current_status,
       max(status_datetime) AS status_at, count(*) AS event_count
FROM ev GROUP BY order_id
