-- uses: orders_latest_version
WITH o AS (
    SELECT customer_id, min(order_datetime) AS first_order_at, max(order_datetime) AS last_order_at,
           count(*) AS order_count
    FROM orders_latest_version WHERE customer_id IS NOT NULL GROUP BY 1
), s AS (
    SELECT customer_id, min(session_start) AS first_session_at,
           max(session_start) AS last_session_at, count(*) AS session_count
    FROM (SELECT * FROM customer_app_sessions
          QUALIFY row_number() OVER (PARTITION BY session_id) = 1)
    WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(o.customer_id, s.customer_id) AS customer_id, o.first_order_at, o.last_order_at,
       coalesce(o.order_count, 0) AS order_count, s.first_session_at, s.last_session_at,
       coalesce(s.session_count, 0) AS session_count
FROM o FULL OUTER JOIN s ON o.customer_id = s.customer_id
