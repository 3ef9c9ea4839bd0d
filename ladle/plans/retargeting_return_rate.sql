-- uses: orders_latest_version
WITH reached AS (
    SELECT campaign_id, customer_id, min(interaction_datetime) AS t
    FROM campaign_interactions JOIN campaign_master USING (campaign_id)
    WHERE campaign_type = 'retargeting' AND customer_id IS NOT NULL GROUP BY 1, 2
), people AS (
    SELECT r.campaign_id, r.customer_id, max(order_datetime) FILTER (WHERE order_datetime < t) AS last_before,
           min(order_datetime) FILTER (WHERE order_datetime > t) AS next_after,
           count(*) FILTER (WHERE order_datetime > t) AS later, sum(total_amount) FILTER (WHERE order_datetime > t) AS spent
    FROM reached r LEFT JOIN orders_latest_version o ON o.customer_id = r.customer_id GROUP BY 1, 2
)
SELECT c.campaign_id, count(p.customer_id) AS targeted_customers, count(last_before) AS active_before,
       count(*) FILTER (WHERE last_before IS NOT NULL AND later > 0) AS returned,
       count(*) FILTER (WHERE last_before IS NOT NULL AND later > 1) AS retained,
       count(*) FILTER (WHERE last_before IS NOT NULL AND later > 0) / nullif(count(last_before), 0) AS return_rate,
       avg(date_diff('day', last_before, next_after)) AS avg_gap_days,
       CAST(coalesce(sum(spent) FILTER (WHERE last_before IS NOT NULL), 0) AS DECIMAL(20,2)) AS spend_after
FROM campaign_master c LEFT JOIN people p ON p.campaign_id = c.campaign_id
WHERE campaign_type = 'retargeting' GROUP BY 1
