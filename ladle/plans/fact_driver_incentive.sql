-- uses: dim_drivers
WITH rows AS (
    SELECT * FROM driver_incentive_logs
    QUALIFY row_number() OVER (PARTITION BY log_id) = 1
), drv_match AS (
    SELECT r.log_id, d.driver_sk, d.effective_start, FALSE AS pre_signup
    FROM rows r
    JOIN dim_drivers d ON r.driver_id = d.driver_id
     AND CAST(r.applied_date AS TIMESTAMP) BETWEEN d.effective_start AND d.effective_end
), drv_first AS (
    SELECT * FROM dim_drivers
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY effective_start) = 1
), drv AS (
    SELECT * FROM drv_match
    UNION ALL
    SELECT r.log_id, f.driver_sk, f.effective_start, TRUE
    FROM rows r LEFT JOIN drv_first f ON r.driver_id = f.driver_id
    WHERE NOT EXISTS (SELECT 1 FROM drv_match m WHERE m.log_id = r.log_id)
)
SELECT d.driver_sk, d.effective_start AS driver_effective_start, r.log_id, r.driver_id,
       r.incentive_program, round(r.bonus_amount, 2)::DECIMAL(10,2) AS bonus_amount,
       r.applied_date, r.delivery_target, r.actual_deliveries, r.bonus_qualified, r.region,
       d.pre_signup AS driver_pre_signup_order,
       current_localtimestamp() AS dwh_load_dt
FROM rows r JOIN drv d ON d.log_id = r.log_id
