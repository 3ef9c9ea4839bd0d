-- uses: orders_latest_version
WITH o AS (
    SELECT *, CAST(order_datetime AS DATE) AS order_date, lower(trim(order_status)) = 'completed' AS done,
           done AND delivery_datetime >= pickup_datetime AS trip
    FROM orders_latest_version
    WHERE driver_id IS NOT NULL AND order_datetime IS NOT NULL
), t AS (
    SELECT *, max(delivery_datetime) OVER (PARTITION BY driver_id, order_date ORDER BY pickup_datetime, delivery_datetime, order_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM o WHERE trip
), busy AS (
    SELECT driver_id, order_date, min(pickup_datetime) AS first_pickup, max(delivery_datetime) AS last_delivery,
           sum(greatest(epoch_us(delivery_datetime - greatest(pickup_datetime, reached)), 0)) / 60000000.0 AS busy
    FROM t GROUP BY 1, 2
), g AS (
    SELECT driver_id, order_date, count(DISTINCT order_id) AS assigned_orders,
           count(DISTINCT order_id) FILTER (WHERE done) AS completed_orders
    FROM o GROUP BY 1, 2
)
SELECT g.driver_id, g.order_date, assigned_orders, completed_orders, round(coalesce(busy, 0), 2) AS busy_minutes,
       round(epoch_us(last_delivery - first_pickup) / 60000000.0, 2) AS span_minutes,
       round(coalesce(busy, 0) / nullif(epoch_us(last_delivery - first_pickup) / 60000000.0, 0), 4) AS utilization
FROM g LEFT JOIN busy b ON g.driver_id = b.driver_id AND g.order_date = b.order_date
