WITH rows AS (
    SELECT DISTINCT * FROM order_transactions
), known AS (
    SELECT DISTINCT restaurant_id FROM restaurants_master
)
SELECT order_id, ingested_at, 'missing_key' AS rule FROM rows
WHERE customer_id IS NULL OR restaurant_id IS NULL OR order_datetime IS NULL
UNION ALL
SELECT order_id, ingested_at, 'negative_amount' FROM rows WHERE total_amount < 0
UNION ALL
SELECT order_id, ingested_at, 'bad_sequence' FROM rows
WHERE pickup_datetime < order_datetime OR delivery_datetime < pickup_datetime
UNION ALL
SELECT order_id, ingested_at, 'invalid_status' FROM rows
WHERE order_status IS NOT NULL
  AND lower(trim(order_status)) NOT IN ('completed', 'canceled', 'failed')
UNION ALL
SELECT order_id, ingested_at, 'unknown_restaurant' FROM rows
WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM known)
