-- uses: mart_ticket_detail, fact_order_transactions, mart_restaurant_repeat
WITH food AS (
    SELECT * FROM mart_ticket_detail WHERE issue_type = 'food'
), g AS (
    SELECT restaurant_id, count(*) AS total_complaints_volume,
           count(DISTINCT customer_id) AS unique_customer_complaints_count,
           count(*) FILTER (WHERE issue_sub_type = 'wrong_item') AS wrong_item_case,
           count(*) FILTER (WHERE issue_sub_type = 'cold') AS cold_case,
           round(sum(resolution_time_hour)::DOUBLE / count(resolution_time_hour), 2)
               ::DECIMAL(10,2) AS avg_resolution_time_hour,
           CAST(sum(compensation_amount) AS DECIMAL(20,2)) AS total_refund,
           round(sum(compensation_amount)::DOUBLE / count(compensation_amount), 2)
               ::DECIMAL(10,2) AS avg_refund_per_ticket
    FROM food GROUP BY 1
), first_ticket AS (
    SELECT restaurant_id, customer_id, min(issue_datetime) AS t
    FROM food WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2
), returned AS (
    SELECT f.restaurant_id, count(DISTINCT f.customer_id) AS n
    FROM first_ticket f
    WHERE EXISTS (SELECT 1 FROM fact_order_transactions o
                  WHERE o.restaurant_id = f.restaurant_id AND o.customer_id = f.customer_id
                    AND o.order_datetime > f.t)
    GROUP BY 1
), orders AS (
    SELECT restaurant_id, count(*) AS n FROM fact_order_transactions
    WHERE restaurant_id IS NOT NULL GROUP BY 1
)
SELECT g.restaurant_id, g.total_complaints_volume, g.unique_customer_complaints_count,
       g.wrong_item_case, g.cold_case, g.avg_resolution_time_hour, g.total_refund,
       g.avg_refund_per_ticket,
       round(g.total_complaints_volume::DOUBLE / nullif(o.n, 0), 2)::DECIMAL(10,2)
           AS complaints_ratio,
       round(r.n::DOUBLE / nullif(g.unique_customer_complaints_count, 0) * 100, 2)
           ::DECIMAL(10,2) AS customer_repeat_rate_after_issue,
       p.repeat_order_rate
FROM g LEFT JOIN orders o ON g.restaurant_id = o.restaurant_id
LEFT JOIN returned r ON g.restaurant_id = r.restaurant_id
LEFT JOIN mart_restaurant_repeat p ON g.restaurant_id = p.restaurant_id
