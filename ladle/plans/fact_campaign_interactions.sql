-- uses: dim_customers
WITH rows AS (
    SELECT * FROM campaign_interactions
    QUALIFY row_number() OVER (PARTITION BY interaction_id) = 1
), cust_match AS (
    SELECT r.interaction_id, d.customer_sk, d.effective_start, FALSE AS pre_signup
    FROM rows r
    JOIN dim_customers d ON r.customer_id = d.customer_id
     AND r.interaction_datetime BETWEEN d.effective_start AND d.effective_end
), cust_first AS (
    SELECT * FROM dim_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_start) = 1
), cust AS (
    SELECT * FROM cust_match
    UNION ALL
    SELECT r.interaction_id, f.customer_sk, f.effective_start, TRUE
    FROM rows r LEFT JOIN cust_first f ON r.customer_id = f.customer_id
    WHERE NOT EXISTS (SELECT 1 FROM cust_match m WHERE m.interaction_id = r.interaction_id)
)
SELECT c.customer_sk, c.effective_start AS customer_effective_start, r.interaction_id,
       r.campaign_id, r.customer_id, r.interaction_datetime, r.event_type, r.platform,
       r.device_type, round(r.ad_cost, 2)::DECIMAL(10,2) AS ad_cost, r.order_id, r.is_new_customer,
       round(r.revenue, 2)::DECIMAL(10,2) AS revenue, r.session_id,
       c.pre_signup AS customer_pre_signup_order,
       current_localtimestamp() AS dwh_load_dt
FROM rows r JOIN cust c ON c.interaction_id = r.interaction_id
