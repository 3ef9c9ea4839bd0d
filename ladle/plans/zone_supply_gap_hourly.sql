-- uses: orders_latest_version
WITH events AS (
    SELECT order_id, lower(trim(status)) AS s, status_datetime AS t FROM order_status_logs
), waits AS (
    SELECT o.order_id, o.delivery_zone, o.order_datetime AS a,
           coalesce(min(t) FILTER (WHERE s = 'accepted'), min(t) FILTER (WHERE s IN ('completed', 'failed', 'canceled')),
                    o.order_datetime) AS b
    FROM orders_latest_version o LEFT JOIN events e ON e.order_id = o.order_id AND e.t >= o.order_datetime
    WHERE o.order_datetime IS NOT NULL GROUP BY 1, 2, 3
), waiting AS (
    SELECT delivery_zone, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS h FROM waits
), active AS (
    SELECT DISTINCT delivery_zone, driver_id, unnest(generate_series(date_trunc('hour', pickup_datetime), date_trunc('hour',
           CASE WHEN delivery_datetime >= pickup_datetime THEN delivery_datetime ELSE pickup_datetime END), INTERVAL 1 HOUR)) AS h
    FROM orders_latest_version WHERE driver_id IS NOT NULL AND pickup_datetime IS NOT NULL
), hours AS (
    SELECT delivery_zone, h, count(*) FILTER (WHERE side = 'w') AS w, count(*) FILTER (WHERE side = 'a') AS a
    FROM (SELECT delivery_zone, h, 'w' AS side FROM waiting UNION ALL SELECT delivery_zone, h, 'a' FROM active) GROUP BY 1, 2
)
SELECT delivery_zone, strftime(h, '%H:00') AS hour_slot, CAST(sum(w) AS BIGINT) AS waiting_orders,
       CAST(sum(a) AS BIGINT) AS active_drivers, count(*) FILTER (WHERE w > a) AS short_hours, max(w - a) AS worst_gap
FROM hours GROUP BY 1, 2
