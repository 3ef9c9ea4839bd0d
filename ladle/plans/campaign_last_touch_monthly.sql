-- uses: orders_latest_version
WITH ads AS (SELECT DISTINCT * FROM campaign_interactions),
touches AS (SELECT * FROM ads WHERE lower(trim(event_type)) IN ('click', 'conversion')),
credited AS (
    SELECT o.order_id, o.customer_id, o.order_datetime, o.total_amount,
           (SELECT arg_max(t.campaign_id, (t.interaction_datetime, t.interaction_id)) FROM touches t
            WHERE t.customer_id = o.customer_id AND t.interaction_datetime <= o.order_datetime) AS campaign_id
    FROM orders_latest_version o
), revenue AS (
    SELECT campaign_id, CAST(date_trunc('month', order_datetime) AS DATE) AS report_month, count(*) AS orders,
           count(DISTINCT customer_id) AS customers, sum(total_amount) AS revenue
    FROM credited GROUP BY 1, 2
), spend AS (
    SELECT campaign_id, CAST(date_trunc('month', interaction_datetime) AS DATE) AS report_month, sum(ad_cost) AS spend
    FROM ads GROUP BY 1, 2
)
SELECT campaign_id, report_month, coalesce(orders, 0) AS orders, coalesce(customers, 0) AS customers,
       CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS attributed_revenue, coalesce(spend, 0) AS ads_spend,
       coalesce(revenue, 0)::DOUBLE / nullif(coalesce(spend, 0), 0) AS return_on_spend
FROM revenue FULL JOIN spend USING (campaign_id, report_month)
