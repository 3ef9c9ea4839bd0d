-- uses: snapshot_customers
SELECT scd_id AS customer_sk, customer_id, signup_date, customer_segment, status, referral_source,
       birth_year, gender, preferred_device,
       CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY customer_id)
            THEN CAST(signup_date AS TIMESTAMP) ELSE valid_from END AS effective_start,
       coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS effective_end,
       current_localtimestamp() AS dwh_load_dt
FROM snapshot_customers
