-- uses: dim_customers, dim_drivers
WITH rows AS (
    SELECT * FROM support_tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY ingested_at DESC) = 1
), cust_match AS (
    SELECT r.ticket_id, d.customer_sk, d.effective_start, FALSE AS pre_signup
    FROM rows r
    JOIN dim_customers d ON r.customer_id = d.customer_id
     AND r.opened_datetime BETWEEN d.effective_start AND d.effective_end
), cust_first AS (
    SELECT * FROM dim_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_start) = 1
), cust AS (
    SELECT * FROM cust_match
    UNION ALL
    SELECT r.ticket_id, f.customer_sk, f.effective_start, TRUE
    FROM rows r LEFT JOIN cust_first f ON r.customer_id = f.customer_id
    WHERE NOT EXISTS (SELECT 1 FROM cust_match m WHERE m.ticket_id = r.ticket_id)
), drv_match AS (
    SELECT r.ticket_id, d.driver_sk, d.effective_start, FALSE AS pre_signup
    FROM rows r
    JOIN dim_drivers d ON r.driver_id = d.driver_id
     AND r.opened_datetime BETWEEN d.effective_start AND d.effective_end
), drv_first AS (
    SELECT * FROM dim_drivers
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY effective_start) = 1
), drv AS (
    SELECT * FROM drv_match
    UNION ALL
    SELECT r.ticket_id, f.driver_sk, f.effective_start, TRUE
    FROM rows r LEFT JOIN drv_first f ON r.driver_id = f.driver_id
    WHERE NOT EXISTS (SELECT 1 FROM drv_match m WHERE m.ticket_id = r.ticket_id)
)
SELECT c.customer_sk, d.driver_sk, c.effective_start AS customer_effective_start,
       d.effective_start AS driver_effective_start, r.ticket_id, r.order_id, r.customer_id,
       r.driver_id, r.restaurant_id, r.issue_type, r.issue_sub_type, r.channel, r.opened_datetime,
       r.resolved_datetime, r.status, r.csat_score,
       round(r.compensation_amount, 2)::DECIMAL(10,2) AS compensation_amount,
       r.resolved_by_agent_id, c.pre_signup AS customer_pre_signup_order,
       d.pre_signup AS driver_pre_signup_order,
       current_localtimestamp() AS dwh_load_dt
FROM rows r JOIN cust c ON c.ticket_id = r.ticket_id JOIN drv d ON d.ticket_id = r.ticket_id
