WITH i AS (
    SELECT *, lower(trim(event_type)) AS e FROM campaign_interactions
    QUALIFY row_number() OVER (PARTITION BY interaction_id) = 1
)
SELECT campaign_id, CAST(interaction_datetime AS DATE) AS day,
       count(*) FILTER (WHERE e = 'impression') AS impressions,
       count(*) FILTER (WHERE e = 'click') AS clicks,
       count(*) FILTER (WHERE e = 'conversion') AS conversions,
       count(*) FILTER (WHERE e IS NULL OR e NOT IN ('impression', 'click', 'conversion'))
           AS untyped,
       coalesce(sum(ad_cost), 0.0) AS spend
FROM i GROUP BY 1, 2
