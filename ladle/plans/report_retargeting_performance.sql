-- uses: mart_order_campaign, mart_retargeting_gap, dim_campaign, dim_customers
WITH a AS (
    SELECT c.objective AS campaign_objective, d.customer_segment,
           count(DISTINCT m.customer_id) AS unique_targeted_count,
           count(DISTINCT m.customer_id) FILTER (WHERE lower(m.event_type) = 'conversion')
               AS unique_returned_count,
           CAST(sum(m.total_amount) FILTER (WHERE lower(m.event_type) = 'conversion')
                AS DECIMAL(20,2)) AS total_spend_by_retargeted_customers
    FROM mart_order_campaign m
    JOIN dim_campaign c ON m.campaign_id = c.campaign_id
    LEFT JOIN dim_customers d ON m.customer_id = d.customer_id
    WHERE c.campaign_type = 'retargeting'
    GROUP BY 1, 2
), b AS (
    SELECT g.campaign_objective, d.customer_segment,
           round(sum(g.time_gap_original_and_returning_orders)::DOUBLE
                 / count(g.time_gap_original_and_returning_orders), 2)::DECIMAL(10,2)
               AS avg_day_gap_original_and_returning_orders,
           round(sum(g.time_gap_returning_and_repeat_orders)::DOUBLE
                 / count(g.time_gap_returning_and_repeat_orders), 2)::DECIMAL(10,2)
               AS avg_day_gap_returning_and_repeat_orders,
           count(*) FILTER (WHERE g.is_order_after_retargeting) AS retention_count
    FROM mart_retargeting_gap g LEFT JOIN dim_customers d ON g.customer_id = d.customer_id
    GROUP BY 1, 2
)
SELECT a.campaign_objective, a.customer_segment, a.unique_targeted_count, a.unique_returned_count,
       a.total_spend_by_retargeted_customers, b.avg_day_gap_original_and_returning_orders,
       b.avg_day_gap_returning_and_repeat_orders, b.retention_count,
       round(b.retention_count::DOUBLE / nullif(a.unique_targeted_count, 0) * 100, 2)
           ::DECIMAL(10,2) AS percent_retention_rate
FROM a LEFT JOIN b ON a.campaign_objective = b.campaign_objective
                  AND a.customer_segment = b.customer_segment
