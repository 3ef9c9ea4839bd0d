-- uses: orders_latest_version
WITH accepted AS (
    SELECT order_id, max(status_datetime) AS accepted_at
    FROM (SELECT * FROM order_status_logs QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
    WHERE lower(trim(status)) = 'accepted' GROUP BY 1
), prep AS (
    SELECT restaurant_id, max(prep_time_min) AS prep_time_min FROM restaurants_master GROUP BY 1
), o AS (
    SELECT o.*, p.prep_time_min,
           epoch_us(o.pickup_datetime - a.accepted_at) AS wait
    FROM orders_latest_version o
    JOIN accepted a ON o.order_id = a.order_id
    LEFT JOIN prep p ON o.restaurant_id = p.restaurant_id
    WHERE o.pickup_datetime IS NOT NULL
)
SELECT restaurant_id, lpad(CAST(hour(order_datetime) AS VARCHAR), 2, '0') || ':00' AS hour_slot,
       count(*) FILTER (WHERE wait >= 0) AS orders,
       round(sum(wait) FILTER (WHERE wait >= 0)::BIGINT / 60000000.0::DOUBLE
             / nullif(count(*) FILTER (WHERE wait >= 0), 0), 2) AS avg_wait_minutes,
       max(prep_time_min) AS prep_time_min,
       count(*) FILTER (WHERE wait > prep_time_min * 60000000::BIGINT) AS late_pickups,
       count(*) FILTER (WHERE wait < 0) AS reversed_times
FROM o GROUP BY 1, 2
