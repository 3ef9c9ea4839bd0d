-- uses: mart_zone_hour
WITH g AS (
    SELECT delivery_zone, hour_slot,
           sum(order_count) AS o, sum(complete_order_count) AS c,
           sum(avg_delivery_minute * complete_order_count) AS w,
           sum(canceled_order_count) AS rejected,
           sum(driver_count) AS drivers, sum(canceled_driver_count) AS canceled_drivers,
           avg(order_count) AS a1, avg(complete_order_count) AS a2,
           avg(canceled_order_count) AS a3, avg(driver_count) AS a4,
           avg(canceled_driver_count) AS a5, sum(late_order_count) AS late
    FROM mart_zone_hour GROUP BY 1, 2
)
SELECT delivery_zone, hour_slot, CAST(o AS BIGINT) AS total_order_count,
       CAST(c AS BIGINT) AS total_complete_order_count,
       round(c::DOUBLE / nullif(o, 0) * 100, 2)::DECIMAL(10,2) AS percent_complete_rate,
       round(w::DOUBLE / nullif(c, 0), 2)::DECIMAL(10,2) AS avg_delivery_minute,
       CAST(rejected AS BIGINT) AS total_reject_order_count,
       round(rejected::DOUBLE / nullif(o, 0) * 100, 2)::DECIMAL(10,2) AS percent_reject_rate,
       CAST(drivers AS BIGINT) AS sum_unique_driver_per_hour_per_day,
       CAST(canceled_drivers AS BIGINT) AS sum_unique_canceled_driver_per_hour_per_day,
       round(a1, 2)::DECIMAL(10,2) AS avg_order_per_hour_per_day,
       round(a2, 2)::DECIMAL(10,2) AS avg_complete_order_per_hour_per_day,
       round(a3, 2)::DECIMAL(10,2) AS avg_reject_order_per_hour_per_day,
       round(a4, 2)::DECIMAL(10,2) AS avg_driver_per_hour_per_day,
       round(a5, 2)::DECIMAL(10,2) AS avg_canceled_driver_per_hour_per_day,
       round(late::DOUBLE / nullif(o, 0) * 100, 2)::DECIMAL(10,2) AS percent_late_delivery_rate
FROM g
