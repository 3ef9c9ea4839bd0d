-- uses: fact_order_transactions
WITH per_customer AS (
    SELECT restaurant_id, customer_id, count(*) AS n
    FROM fact_order_transactions GROUP BY 1, 2
), per_restaurant AS (
    SELECT restaurant_id, count(customer_id) AS unique_customer,
           nullif(count(*) FILTER (WHERE customer_id IS NOT NULL AND n > 1), 0)
               AS unique_customer_repeat_order
    FROM per_customer GROUP BY 1
)
SELECT restaurant_id, unique_customer, unique_customer_repeat_order,
       round(unique_customer_repeat_order::DOUBLE / nullif(unique_customer, 0) * 100, 2)
           ::DECIMAL(10,2) AS repeat_order_rate
FROM per_restaurant
