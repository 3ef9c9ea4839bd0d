-- uses: orders_latest_version
WITH timed AS (
    SELECT customer_id, total_amount, CAST(date_trunc('month', order_datetime) AS DATE) AS m,
           min(CAST(date_trunc('month', order_datetime) AS DATE)) OVER (PARTITION BY customer_id) AS cohort_month
    FROM orders_latest_version WHERE customer_id IS NOT NULL AND order_datetime IS NOT NULL
), sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM timed GROUP BY 1),
months AS (
    SELECT cohort_month, cohort_customers,
           CAST(unnest(generate_series(cohort_month, (SELECT max(m) FROM timed), INTERVAL 1 MONTH)) AS DATE) AS m
    FROM sizes
)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.m) AS INT) AS months_after, g.cohort_customers,
       count(DISTINCT customer_id) AS active_customers, count(customer_id) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT customer_id) / g.cohort_customers AS retention_rate
FROM months g LEFT JOIN timed t ON t.cohort_month = g.cohort_month AND t.m = g.m
GROUP BY g.cohort_month, g.m, g.cohort_customers
