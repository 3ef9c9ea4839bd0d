-- uses: mart_order_campaign
SELECT CAST(date_trunc('month', interaction_datetime) AS DATE) AS report_month, campaign_id,
       platform,
       count(event_type) AS impressions,
       count(*) FILTER (WHERE lower(event_type) IN ('click', 'conversion')) AS clicks,
       count(*) FILTER (WHERE lower(event_type) = 'conversion') AS conversions,
       count(DISTINCT customer_id) FILTER (WHERE event_type IN ('click', 'conversion'))
           AS unique_clickers,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'conversion') AS purchasers,
       CAST(sum(ad_cost) AS DECIMAL(20,2)) AS ads_spend,
       CAST(sum(CASE WHEN event_type = 'conversion' THEN total_amount ELSE 0 END)
            AS DECIMAL(20,2)) AS attributed_revenue,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM mart_order_campaign
WHERE campaign_id IS NOT NULL
GROUP BY 1, 2, 3
