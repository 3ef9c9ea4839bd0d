-- uses: fact_order_transactions, fact_order_status, fact_support_ticket, dim_drivers
WITH status_times AS (
    SELECT order_id,
           max(status_datetime) FILTER (WHERE status = 'created') AS created_ts,
           max(status_datetime) FILTER (WHERE status = 'accepted') AS accepted_ts,
           max(status_datetime) FILTER (WHERE status = 'picked_up') AS picked_up_ts,
           max(status_datetime) FILTER (WHERE status = 'completed') AS completed_ts,
           max(status_datetime) FILTER (WHERE status = 'failed') AS failed_ts,
           max(status_datetime) FILTER (WHERE status = 'canceled') AS canceled_ts
    FROM fact_order_status GROUP BY order_id
)
SELECT f.order_id, f.customer_id, f.restaurant_id, f.driver_id, f.order_datetime,
       f.pickup_datetime, f.delivery_datetime, f.order_status, f.delivery_zone, f.total_amount,
       f.payment_method, f.is_late_delivery, f.delivery_distance_km, f.customer_pre_signup_order,
       f.driver_pre_signup_order, p.created_ts, p.accepted_ts, p.picked_up_ts, p.completed_ts,
       p.failed_ts, p.canceled_ts, t.csat_score, d.vehicle_type, d.region,
       CAST(date_diff('minute', p.created_ts, p.accepted_ts) AS DECIMAL(10,2))
           AS responsiveness_minute,
       CAST(date_diff('minute', p.picked_up_ts, p.completed_ts) AS DECIMAL(10,2))
           AS transport_minute,
       CAST(date_diff('minute', p.created_ts, p.completed_ts) AS DECIMAL(10,2)) AS delivery_minute
FROM fact_order_transactions f
LEFT JOIN status_times p ON f.order_id = p.order_id
LEFT JOIN fact_support_ticket t ON f.order_id = t.order_id
LEFT JOIN dim_drivers d ON f.driver_sk = d.driver_sk
