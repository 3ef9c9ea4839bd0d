-- uses: snapshot_drivers
SELECT scd_id AS driver_sk, driver_id, join_date, vehicle_type, region, active_status,
       driver_rating, bonus_tier,
       CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY driver_id)
            THEN CAST(join_date AS TIMESTAMP) ELSE valid_from END AS effective_start,
       coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS effective_end,
       current_localtimestamp() AS dwh_load_dt
FROM snapshot_drivers
