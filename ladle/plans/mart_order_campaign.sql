-- uses: fact_order_transactions, dim_customers, fact_campaign_interactions, dim_restaurants
WITH validated AS (
    SELECT f.*,
           CASE WHEN NOT f.customer_pre_signup_order THEN row_number() OVER (
               PARTITION BY f.customer_id, f.customer_pre_signup_order
               ORDER BY f.order_datetime, f.order_id, f.customer_effective_start,
                        f.driver_effective_start) END AS seq_validated
    FROM fact_order_transactions f
), joined AS (
    SELECT v.order_id, v.order_datetime, v.order_status, v.delivery_zone, v.total_amount,
           v.payment_method, v.is_late_delivery, v.customer_id, v.seq_validated,
           c.signup_date, c.referral_source, c.birth_year, c.gender,
           r.category AS restaurant_category, r.average_rating,
           i.interaction_id, i.campaign_id, i.interaction_datetime, i.event_type, i.platform,
           i.device_type, i.ad_cost, i.is_new_customer,
           i.customer_pre_signup_order
    FROM validated v
    JOIN dim_customers c ON v.customer_sk = c.customer_sk
    LEFT JOIN fact_campaign_interactions i ON v.order_id = i.order_id
    LEFT JOIN dim_restaurants r ON v.restaurant_id = r.restaurant_id
)
SELECT order_id, order_datetime, order_status, delivery_zone, total_amount, payment_method,
       is_late_delivery, customer_id,
       row_number() OVER (
           PARTITION BY customer_id
           ORDER BY order_datetime NULLS FIRST, order_id NULLS FIRST, order_status NULLS FIRST,
                    delivery_zone NULLS FIRST, total_amount NULLS FIRST, payment_method NULLS FIRST,
                    is_late_delivery NULLS FIRST, customer_id NULLS FIRST,
                    seq_validated NULLS FIRST, signup_date NULLS FIRST,
                    referral_source NULLS FIRST, birth_year NULLS FIRST, gender NULLS FIRST,
                    restaurant_category NULLS FIRST, average_rating NULLS FIRST,
                    interaction_id NULLS FIRST, campaign_id NULLS FIRST,
                    interaction_datetime NULLS FIRST, event_type NULLS FIRST, platform NULLS FIRST,
                    device_type NULLS FIRST, ad_cost NULLS FIRST, is_new_customer NULLS FIRST,
                    customer_pre_signup_order NULLS FIRST) AS customer_order_sequence,
       seq_validated AS customer_order_sequence_after_validate,
       signup_date, referral_source, birth_year, gender, restaurant_category, average_rating,
       interaction_id, campaign_id, interaction_datetime, event_type, platform, device_type,
       ad_cost, is_new_customer, customer_pre_signup_order
FROM joined
