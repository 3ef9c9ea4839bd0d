-- uses: mart_order_campaign, dim_campaign
WITH anchors AS (
    SELECT c.objective AS campaign_objective, m.customer_id,
           min(m.order_datetime) AS first_conversion
    FROM mart_order_campaign m JOIN dim_campaign c ON m.campaign_id = c.campaign_id
    WHERE c.campaign_type = 'retargeting'
    GROUP BY 1, 2
), around AS (
    SELECT a.campaign_objective, a.customer_id, a.first_conversion,
           (SELECT max(m.order_datetime) FROM mart_order_campaign m
             WHERE m.customer_id = a.customer_id AND m.order_datetime < a.first_conversion)
               AS before_ts,
           (SELECT min(m.order_datetime) FROM mart_order_campaign m
             WHERE m.customer_id = a.customer_id AND m.order_datetime > a.first_conversion)
               AS after_ts
    FROM anchors a
)
SELECT campaign_objective, customer_id, first_conversion,
       before_ts AS last_order_datetime_before_conversion,
       after_ts AS first_order_datetime_after_conversion,
       before_ts IS NOT NULL AS is_order_before_retargeting,
       after_ts IS NOT NULL AS is_order_after_retargeting,
       CAST(date_diff('day', CAST(before_ts AS DATE), CAST(first_conversion AS DATE)) AS BIGINT)
           AS time_gap_original_and_returning_orders,
       CAST(date_diff('day', CAST(first_conversion AS DATE), CAST(after_ts AS DATE)) AS BIGINT)
           AS time_gap_returning_and_repeat_orders
FROM around
