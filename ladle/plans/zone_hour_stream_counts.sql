SELECT delivery_zone, date_trunc('hour', order_datetime) AS window_start,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE lower(trim(order_status)) = 'completed')
           AS completed_orders
FROM order_transactions
WHERE order_datetime IS NOT NULL
GROUP BY 1, 2
