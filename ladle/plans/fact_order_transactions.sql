-- uses: orders_latest_version, dim_customers, dim_drivers
WITH cust_match AS (
    SELECT o.order_id, d.customer_sk, d.effective_start, FALSE AS pre_signup
    FROM orders_latest_version o
    JOIN dim_customers d ON o.customer_id = d.customer_id
     AND o.order_datetime BETWEEN d.effective_start AND d.effective_end
), cust_first AS (
    SELECT * FROM dim_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_start) = 1
), cust AS (
    SELECT * FROM cust_match
    UNION ALL
    SELECT o.order_id, f.customer_sk, f.effective_start, TRUE
    FROM orders_latest_version o LEFT JOIN cust_first f ON o.customer_id = f.customer_id
    WHERE NOT EXISTS (SELECT 1 FROM cust_match m WHERE m.order_id = o.order_id)
), drv_match AS (
    SELECT o.order_id, d.driver_sk, d.effective_start, FALSE AS pre_signup
    FROM orders_latest_version o
    JOIN dim_drivers d ON o.driver_id = d.driver_id
     AND o.order_datetime BETWEEN d.effective_start AND d.effective_end
), drv_first AS (
    SELECT * FROM dim_drivers
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY effective_start) = 1
), drv AS (
    SELECT * FROM drv_match
    UNION ALL
    SELECT o.order_id, f.driver_sk, f.effective_start, TRUE
    FROM orders_latest_version o LEFT JOIN drv_first f ON o.driver_id = f.driver_id
    WHERE NOT EXISTS (SELECT 1 FROM drv_match m WHERE m.order_id = o.order_id)
)
SELECT c.customer_sk, d.driver_sk, c.effective_start AS customer_effective_start,
       d.effective_start AS driver_effective_start, o.order_id, o.customer_id, o.restaurant_id,
       o.driver_id, o.order_datetime, o.pickup_datetime, o.delivery_datetime, o.order_status,
       o.delivery_zone, o.total_amount, o.payment_method, o.is_late_delivery,
       o.delivery_distance_km, c.pre_signup AS customer_pre_signup_order,
       d.pre_signup AS driver_pre_signup_order,
       current_localtimestamp() AS dwh_load_dt
FROM orders_latest_version o
JOIN cust c ON c.order_id = o.order_id
JOIN drv d ON d.order_id = o.order_id
