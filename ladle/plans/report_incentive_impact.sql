-- uses: mart_incentive_detail, mart_order_driver
WITH base AS (
    SELECT round(sum(total_amount)::DOUBLE / count(total_amount), 2)::DECIMAL(10,2)
               AS avg_total_amount,
           round(sum(delivery_minute)::DOUBLE / count(delivery_minute), 2)::DECIMAL(10,2)
               AS avg_delivery_minute,
           round(count(*) FILTER (WHERE lower(order_status) = 'completed')::DOUBLE
                 / nullif(count(DISTINCT order_id), 0) * 100, 2)::DECIMAL(10,2)
               AS percent_complete_rate,
           round(count(*) FILTER (WHERE lower(order_status) = 'canceled')::DOUBLE
                 / nullif(count(DISTINCT order_id), 0) * 100, 2)::DECIMAL(10,2)
               AS percent_canceled_rate,
           round(count(*) FILTER (WHERE is_late_delivery)::DOUBLE
                 / nullif(count(DISTINCT order_id), 0) * 100, 2)::DECIMAL(10,2)
               AS percent_late_order_count,
           count(DISTINCT driver_id) AS drivers
    FROM mart_order_driver
), per_day AS (
    SELECT round(avg(n), 2)::DECIMAL(10,2) AS v
    FROM (SELECT driver_id, CAST(order_datetime AS DATE) AS d,
                 count(*) FILTER (WHERE lower(order_status) = 'completed') AS n
          FROM mart_order_driver GROUP BY 1, 2)
)
SELECT i.incentive_program, i.avg_total_amount_incentive_period, b.avg_total_amount,
       i.bonus_amount, i.avg_bonus_amount,
       round(i.driver_count_incentive_period::DOUBLE / nullif(b.drivers, 0) * 100, 2)
           ::DECIMAL(10,2) AS participation_rate,
       i.complete_order_count_incentive_period AS completed_deliveries_incentive_period,
       i.avg_delivery_minute_incentive_period, b.avg_delivery_minute,
       i.percent_complete_rate_incentive_period, b.percent_complete_rate,
       i.percent_canceled_rate_incentive_period, b.percent_canceled_rate,
       i.percent_late_order_count_incentive_period, b.percent_late_order_count,
       i.avg_actual_deliveries_per_driver_incentive_period,
       p.v AS avg_actual_deliveries_per_driver
FROM mart_incentive_detail i, base b, per_day p
