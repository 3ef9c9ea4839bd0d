WITH rows AS (
    SELECT DISTINCT * FROM drivers_master
), compared AS (
    SELECT *,
           lag(extracted_at) OVER w AS prev_extract,
           lag(vehicle_type) OVER w AS prev_vehicle,
           lag(region) OVER w AS prev_region,
           lag(active_status) OVER w AS prev_status,
           lag(driver_rating) OVER w AS prev_rating,
           lag(bonus_tier) OVER w AS prev_tier
    FROM rows
    WINDOW w AS (PARTITION BY driver_id ORDER BY extracted_at)
), opened AS (
    SELECT * FROM compared
    WHERE prev_extract IS NULL
       OR prev_vehicle IS DISTINCT FROM vehicle_type
       OR prev_region IS DISTINCT FROM region
       OR prev_status IS DISTINCT FROM active_status
       OR prev_rating IS DISTINCT FROM driver_rating
       OR prev_tier IS DISTINCT FROM bonus_tier
)
SELECT md5(CAST(driver_id AS VARCHAR) || '|' || CAST(extracted_at AS VARCHAR)) AS scd_id,
       driver_id, join_date, vehicle_type, region, active_status, driver_rating, bonus_tier,
       extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY driver_id ORDER BY extracted_at) AS valid_to
FROM opened
