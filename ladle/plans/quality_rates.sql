WITH sizes AS (
SELECT 'customers_master' AS source_table, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers_master)) AS distinct_row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM customers_master WHERE customer_id IS NOT NULL
                                          GROUP BY customer_id, extracted_at) WHERE n > 1) AS repeated_key_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_id_rows
FROM customers_master
UNION ALL
SELECT 'drivers_master' AS source_table, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers_master)) AS distinct_row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM drivers_master WHERE driver_id IS NOT NULL
                                          GROUP BY driver_id, extracted_at) WHERE n > 1) AS repeated_key_rows,
       count(*) FILTER (WHERE driver_id IS NULL) AS missing_id_rows
FROM drivers_master
UNION ALL
SELECT 'restaurants_master' AS source_table, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM restaurants_master)) AS distinct_row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM restaurants_master WHERE restaurant_id IS NOT NULL
                                          GROUP BY restaurant_id) WHERE n > 1) AS repeated_key_rows,
       count(*) FILTER (WHERE restaurant_id IS NULL) AS missing_id_rows
FROM restaurants_master
UNION ALL
SELECT 'campaign_master' AS source_table, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_master)) AS distinct_row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM campaign_master WHERE campaign_id IS NOT NULL
                                          GROUP BY campaign_id) WHERE n > 1) AS repeated_key_rows,
       count(*) FILTER (WHERE campaign_id IS NULL) AS missing_id_rows
FROM campaign_master
UNION ALL
SELECT 'order_transactions' AS source_table, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_transactions)) AS distinct_row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM order_transactions WHERE order_id IS NOT NULL
                                          GROUP BY order_id) WHERE n > 1) AS repeated_key_rows,
       count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR restaurant_id IS NULL OR driver_id IS NULL) AS missing_id_rows
FROM order_transactions
UNION ALL
SELECT 'order_status_logs' AS source_table, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_status_logs)) AS distinct_row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM order_status_logs WHERE log_id IS NOT NULL
                                          GROUP BY log_id) WHERE n > 1) AS repeated_key_rows,
       count(*) FILTER (WHERE log_id IS NULL OR order_id IS NULL) AS missing_id_rows
FROM order_status_logs
UNION ALL
SELECT 'campaign_interactions' AS source_table, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_interactions)) AS distinct_row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM campaign_interactions WHERE interaction_id IS NOT NULL
                                          GROUP BY interaction_id) WHERE n > 1) AS repeated_key_rows,
       count(*) FILTER (WHERE interaction_id IS NULL OR campaign_id IS NULL OR customer_id IS NULL OR order_id IS NULL OR session_id IS NULL) AS missing_id_rows
FROM campaign_interactions
UNION ALL
SELECT 'customer_app_sessions' AS source_table, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_app_sessions)) AS distinct_row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM customer_app_sessions WHERE session_id IS NOT NULL
                                          GROUP BY session_id) WHERE n > 1) AS repeated_key_rows,
       count(*) FILTER (WHERE session_id IS NULL OR customer_id IS NULL) AS missing_id_rows
FROM customer_app_sessions
UNION ALL
SELECT 'driver_incentive_logs' AS source_table, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM driver_incentive_logs)) AS distinct_row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM driver_incentive_logs WHERE log_id IS NOT NULL
                                          GROUP BY log_id) WHERE n > 1) AS repeated_key_rows,
       count(*) FILTER (WHERE log_id IS NULL OR driver_id IS NULL) AS missing_id_rows
FROM driver_incentive_logs
UNION ALL
SELECT 'support_tickets' AS source_table, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM support_tickets)) AS distinct_row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM support_tickets WHERE ticket_id IS NOT NULL
                                          GROUP BY ticket_id) WHERE n > 1) AS repeated_key_rows,
       count(*) FILTER (WHERE ticket_id IS NULL OR order_id IS NULL OR customer_id IS NULL OR driver_id IS NULL OR restaurant_id IS NULL OR resolved_by_agent_id IS NULL) AS missing_id_rows
FROM support_tickets
UNION ALL
SELECT 'support_ticket_status_logs' AS source_table, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM support_ticket_status_logs)) AS distinct_row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM support_ticket_status_logs WHERE log_id IS NOT NULL
                                          GROUP BY log_id) WHERE n > 1) AS repeated_key_rows,
       count(*) FILTER (WHERE log_id IS NULL OR ticket_id IS NULL OR agent_id IS NULL) AS missing_id_rows
FROM support_ticket_status_logs
)
SELECT source_table, row_count, distinct_row_count, CAST(repeated_key_rows AS BIGINT) AS repeated_key_rows,
       missing_id_rows, (row_count - distinct_row_count)::DOUBLE / row_count AS duplicate_rate,
       missing_id_rows::DOUBLE / row_count AS missing_id_rate
FROM sizes
