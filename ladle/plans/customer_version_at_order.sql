-- uses: orders_latest_version, dim_customers
SELECT o.order_id, o.customer_id, o.order_datetime, d.effective_start AS customer_effective_start,
       d.customer_segment, d.status, d.preferred_device,
       d.effective_start IS NULL AS is_pre_signup
FROM orders_latest_version o
LEFT JOIN dim_customers d ON o.customer_id = d.customer_id
 AND o.order_datetime >= d.effective_start AND o.order_datetime < d.effective_end
