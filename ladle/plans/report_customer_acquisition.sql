-- uses: mart_order_campaign, fact_customer_session, dim_campaign
WITH order_span AS (
    SELECT customer_id, CAST(min(order_datetime) AS DATE) AS first_order,
           CAST(max(order_datetime) AS DATE) AS last_order
    FROM mart_order_campaign GROUP BY 1
), session_span AS (
    SELECT customer_id, CAST(min(session_start) AS DATE) AS first_session,
           CAST(max(session_start) AS DATE) AS last_session
    FROM fact_customer_session GROUP BY 1
), rows AS (
    SELECT m.*, c.channel, o.first_order, o.last_order, s.first_session, s.last_session,
           date_diff('day', o.first_order, greatest(o.last_order, s.last_session)) AS active_days,
           date_diff('day', least(o.first_order, s.first_session), o.first_order) AS lead_days
    FROM mart_order_campaign m
    LEFT JOIN dim_campaign c ON m.campaign_id = c.campaign_id
    LEFT JOIN order_span o ON m.customer_id = o.customer_id
    LEFT JOIN session_span s ON m.customer_id = s.customer_id
    WHERE m.campaign_id IS NOT NULL
), repeaters AS (
    SELECT campaign_id,
           nullif(count(*) FILTER (WHERE customer_id IS NOT NULL AND n > 1), 0)
               AS repeat_customer_count
    FROM (SELECT campaign_id, customer_id, count(*) AS n FROM mart_order_campaign
          WHERE campaign_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), grouped AS (
    SELECT campaign_id, channel, platform,
           count(*) FILTER (WHERE customer_order_sequence = 1) AS new_customer_count,
           count(*) FILTER (WHERE customer_order_sequence_after_validate = 1)
               AS first_orders_from_validate_customers_count,
           round(sum(total_amount)::DOUBLE / count(total_amount), 2)::DECIMAL(10,2)
               AS avg_order_value,
           count(DISTINCT order_id) AS transaction_count,
           round(sum(active_days)::DOUBLE / count(active_days), 2)::DECIMAL(10,2)
               AS avg_days_active_after_first_purchase,
           round(sum(lead_days)::DOUBLE / count(lead_days), 2)::DECIMAL(10,2)
               AS avg_days_from_first_interaction_to_purchase,
           CAST(sum(ad_cost) AS DECIMAL(20,2)) AS ad_cost
    FROM rows GROUP BY 1, 2, 3
)
SELECT g.campaign_id, g.channel, g.platform, g.new_customer_count,
       g.first_orders_from_validate_customers_count, g.avg_order_value, g.transaction_count,
       g.avg_days_active_after_first_purchase, g.avg_days_from_first_interaction_to_purchase,
       g.ad_cost, r.repeat_customer_count,
       round(g.ad_cost::DOUBLE / nullif(g.new_customer_count, 0), 2)::DECIMAL(10,2)
           AS cost_of_customer_acquisition
FROM grouped g LEFT JOIN repeaters r ON g.campaign_id = r.campaign_id
