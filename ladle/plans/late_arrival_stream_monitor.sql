WITH o AS (
    SELECT *, epoch_us(ingested_at) - epoch_us(order_datetime) AS lag_us
    FROM order_transactions
    QUALIFY row_number() OVER (PARTITION BY order_id, ingested_at) = 1
)
SELECT CAST(ingested_at AS DATE) AS arrival_day, count(*) AS rows,
       count(*) FILTER (WHERE lag_us > 259200000000) AS late_rows,
       count(*) FILTER (WHERE lag_us > 1209600000000) AS very_late_rows,
       max(CAST(floor(lag_us / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM o GROUP BY 1
