-- uses: orders_latest_version
WITH o AS (
    SELECT order_id, customer_id, order_datetime,
           row_number() OVER w AS order_seq,
           lag(CAST(order_datetime AS DATE)) OVER w AS prev_day
    FROM orders_latest_version
    WHERE customer_id IS NOT NULL AND order_datetime IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_datetime, order_id)
)
SELECT order_id, customer_id, order_datetime, order_seq, order_seq = 1 AS is_first_order,
       CAST(date_diff('day', prev_day, CAST(order_datetime AS DATE)) AS INTEGER)
           AS days_since_previous
FROM o
