-- uses: mart_campaign_monthly, dim_campaign
SELECT m.report_month, m.campaign_id, c.campaign_name, c.campaign_type, m.platform, c.channel,
       c.objective, c.budget AS total_budget, m.ads_spend, m.attributed_revenue,
       round(m.attributed_revenue::DOUBLE / nullif(m.ads_spend::DOUBLE, 0), 2)::DECIMAL(10,2)
           AS return_on_ads_spend,
       round(m.ads_spend::DOUBLE / nullif(m.purchasers, 0), 2)::DECIMAL(10,2)
           AS cost_per_acquisition,
       m.impressions, m.clicks, m.conversions,
       round(m.clicks::DOUBLE / nullif(m.impressions, 0) * 100, 2)::DECIMAL(10,2)
           AS click_through_rate,
       round(m.ads_spend::DOUBLE / nullif(m.clicks, 0), 2)::DECIMAL(10,2) AS cost_per_click,
       round(m.conversions::DOUBLE / nullif(m.clicks, 0) * 100, 2)::DECIMAL(10,2)
           AS conversion_rate,
       m.unique_clickers, m.purchasers
FROM mart_campaign_monthly m JOIN dim_campaign c ON m.campaign_id = c.campaign_id
