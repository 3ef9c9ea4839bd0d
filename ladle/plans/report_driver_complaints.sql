-- uses: mart_ticket_detail, fact_order_transactions, dim_drivers
WITH g AS (
    SELECT driver_id, count(*) AS total_complaints_volume,
           count(*) FILTER (WHERE issue_sub_type = 'not_delivered') AS not_delivered_case,
           count(*) FILTER (WHERE issue_sub_type = 'late') AS late_case,
           count(*) FILTER (WHERE issue_sub_type = 'cold') AS cold_case,
           count(*) FILTER (WHERE issue_sub_type = 'wrong_item') AS wrong_item_case,
           count(*) FILTER (WHERE issue_sub_type = 'no_mask') AS no_mask_case,
           count(*) FILTER (WHERE issue_sub_type = 'rude') AS rude_case,
           round(sum(resolution_time_hour)::DOUBLE / count(resolution_time_hour), 2)
               ::DECIMAL(10,2) AS avg_resolution_time_hour,
           round(sum(csat_score)::DOUBLE / count(csat_score), 2)::DECIMAL(10,2)
               AS customer_satisfaction_scores
    FROM mart_ticket_detail WHERE issue_type <> 'payment' GROUP BY 1
), orders AS (
    SELECT driver_id, count(*) AS n FROM fact_order_transactions
    WHERE driver_id IS NOT NULL GROUP BY 1
)
SELECT g.driver_id, g.total_complaints_volume, g.not_delivered_case, g.late_case, g.cold_case,
       g.wrong_item_case, g.no_mask_case, g.rude_case, g.avg_resolution_time_hour,
       g.customer_satisfaction_scores, d.driver_rating, d.effective_start AS driver_effective_start,
       round(g.total_complaints_volume::DOUBLE / nullif(o.n, 0), 2)::DECIMAL(10,2)
           AS complaints_ratio
FROM g LEFT JOIN dim_drivers d ON g.driver_id = d.driver_id
LEFT JOIN orders o ON g.driver_id = o.driver_id
