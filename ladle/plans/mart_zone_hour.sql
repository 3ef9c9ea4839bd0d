-- uses: mart_order_driver
SELECT delivery_zone, CAST(order_datetime AS DATE) AS order_date,
       lpad(CAST(hour(order_datetime) AS VARCHAR), 2, '0') || ':00' AS hour_slot,
       count(DISTINCT order_id) AS order_count,
       count(*) FILTER (WHERE lower(order_status) = 'completed') AS complete_order_count,
       round(sum(delivery_minute)::DOUBLE / count(delivery_minute), 2)::DECIMAL(10,2)
           AS avg_delivery_minute,
       count(*) FILTER (WHERE lower(order_status) = 'canceled') AS canceled_order_count,
       count(DISTINCT driver_id) AS driver_count,
       count(DISTINCT driver_id) FILTER (WHERE lower(order_status) = 'canceled')
           AS canceled_driver_count,
       count(*) FILTER (WHERE is_late_delivery) AS late_order_count
FROM mart_order_driver
GROUP BY 1, 2, 3
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
