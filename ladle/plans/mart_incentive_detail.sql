-- uses: mart_order_driver, fact_driver_incentive
WITH matched AS (
    SELECT i.incentive_program, m.*
    FROM mart_order_driver m
    JOIN fact_driver_incentive i
      ON m.driver_id = i.driver_id AND CAST(m.order_datetime AS DATE) = i.applied_date
), perf AS (
    SELECT incentive_program,
           round(sum(total_amount)::DOUBLE / count(total_amount), 2)::DECIMAL(10,2)
               AS avg_total_amount_incentive_period,
           round(sum(delivery_minute)::DOUBLE / count(delivery_minute), 2)::DECIMAL(10,2)
               AS avg_delivery_minute_incentive_period,
           round(count(*) FILTER (WHERE lower(order_status) = 'completed')::DOUBLE
                 / nullif(count(DISTINCT order_id), 0) * 100, 2)::DECIMAL(10,2)
               AS percent_complete_rate_incentive_period,
           round(count(*) FILTER (WHERE lower(order_status) = 'canceled')::DOUBLE
                 / nullif(count(DISTINCT order_id), 0) * 100, 2)::DECIMAL(10,2)
               AS percent_canceled_rate_incentive_period,
           round(count(*) FILTER (WHERE is_late_delivery)::DOUBLE
                 / nullif(count(DISTINCT order_id), 0) * 100, 2)::DECIMAL(10,2)
               AS percent_late_order_count_incentive_period
    FROM matched GROUP BY 1
), pay AS (
    SELECT incentive_program,
           count(DISTINCT driver_id) AS driver_count_incentive_period,
           round(sum(actual_deliveries)::DOUBLE / count(actual_deliveries), 2)::DECIMAL(10,2)
               AS avg_actual_deliveries_per_driver_incentive_period,
           CAST(sum(actual_deliveries) AS BIGINT) AS complete_order_count_incentive_period,
           round(sum(bonus_amount)::DOUBLE / count(bonus_amount), 2)::DECIMAL(10,2)
               AS avg_bonus_amount,
           CAST(sum(bonus_amount) AS DECIMAL(20,2)) AS bonus_amount
    FROM fact_driver_incentive GROUP BY 1
)
SELECT p.incentive_program, p.avg_total_amount_incentive_period,
       p.avg_delivery_minute_incentive_period, p.percent_complete_rate_incentive_period,
       p.percent_canceled_rate_incentive_period, p.percent_late_order_count_incentive_period,
       q.driver_count_incentive_period, q.avg_actual_deliveries_per_driver_incentive_period,
       q.complete_order_count_incentive_period, q.avg_bonus_amount, q.bonus_amount
FROM perf p JOIN pay q ON p.incentive_program = q.incentive_program
