-- uses: mart_order_driver
WITH g AS (
    SELECT driver_id, vehicle_type, delivery_zone,
           count(order_status) AS no_of_assign,
           count(*) FILTER (WHERE lower(order_status) = 'completed') AS no_of_complete,
           round(sum(responsiveness_minute)::DOUBLE / count(responsiveness_minute), 2)
               ::DECIMAL(10,2) AS responsiveness_minute,
           round(sum(transport_minute)::DOUBLE / count(transport_minute), 2)::DECIMAL(10,2)
               AS transport_minute,
           count(*) FILTER (WHERE is_late_delivery) AS late_delivery_count,
           round(sum(csat_score)::DOUBLE / count(csat_score), 2)::DECIMAL(10,2) AS rating,
           count(csat_score) AS customer_issue_count
    FROM mart_order_driver GROUP BY 1, 2, 3
)
SELECT driver_id, vehicle_type, delivery_zone, no_of_assign, no_of_complete,
       round(no_of_complete::DOUBLE / nullif(no_of_assign, 0) * 100, 2)::DECIMAL(10,2)
           AS complete_rate,
       responsiveness_minute, transport_minute, late_delivery_count,
       round(late_delivery_count::DOUBLE / nullif(no_of_assign, 0) * 100, 2)::DECIMAL(10,2)
           AS late_delivery_rate,
       rating, customer_issue_count
FROM g
