WITH ev AS (
    SELECT *, lower(trim(status)) AS s FROM order_status_logs
    QUALIFY row_number() OVER (PARTITION BY log_id) = 1
)
SELECT order_id,
       max(status_datetime) FILTER (WHERE s = 'created') AS created_ts,
       max(status_datetime) FILTER (WHERE s = 'accepted') AS accepted_ts,
       max(status_datetime) FILTER (WHERE s = 'picked_up') AS picked_up_ts,
       max(status_datetime) FILTER (WHERE s = 'completed') AS completed_ts,
       max(status_datetime) FILTER (WHERE s = 'failed') AS failed_ts,
       max(status_datetime) FILTER (WHERE s = 'canceled') AS canceled_ts,
       count(*) AS event_count,
       count(*) FILTER (WHERE s = 'accepted') AS accepted_count,
       arg_max(status, (status_datetime, log_id)) FILTER (WHERE status_datetime IS NOT NULL)
           AS latest_status
FROM ev GROUP BY order_id
