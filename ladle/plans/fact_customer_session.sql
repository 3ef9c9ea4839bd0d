-- uses: dim_customers
WITH rows AS (
    SELECT * FROM customer_app_sessions
    QUALIFY row_number() OVER (PARTITION BY session_id) = 1
), cust_match AS (
    SELECT r.session_id, d.customer_sk, d.effective_start, FALSE AS pre_signup
    FROM rows r
    JOIN dim_customers d ON r.customer_id = d.customer_id
     AND r.session_start BETWEEN d.effective_start AND d.effective_end
), cust_first AS (
    SELECT * FROM dim_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_start) = 1
), cust AS (
    SELECT * FROM cust_match
    UNION ALL
    SELECT r.session_id, f.customer_sk, f.effective_start, TRUE
    FROM rows r LEFT JOIN cust_first f ON r.customer_id = f.customer_id
    WHERE NOT EXISTS (SELECT 1 FROM cust_match m WHERE m.session_id = r.session_id)
)
SELECT c.customer_sk, c.effective_start AS customer_effective_start, r.session_id, r.customer_id,
       r.session_start, r.session_end, r.device_type, r.os_version, r.app_version, r.location,
       c.pre_signup AS customer_pre_signup_order,
       current_localtimestamp() AS dwh_load_dt
FROM rows r JOIN cust c ON c.session_id = r.session_id
