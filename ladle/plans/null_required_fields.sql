SELECT 'customers_master' AS source_table, 'customer_id' AS column_name,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_rows
FROM customers_master
UNION ALL
SELECT 'drivers_master' AS source_table, 'driver_id' AS column_name,
       count(*) FILTER (WHERE driver_id IS NULL) AS null_rows
FROM drivers_master
UNION ALL
SELECT 'restaurants_master' AS source_table, 'restaurant_id' AS column_name,
       count(*) FILTER (WHERE restaurant_id IS NULL) AS null_rows
FROM restaurants_master
UNION ALL
SELECT 'restaurants_master' AS source_table, 'name' AS column_name,
       count(*) FILTER (WHERE name IS NULL) AS null_rows
FROM restaurants_master
UNION ALL
SELECT 'restaurants_master' AS source_table, 'city' AS column_name,
       count(*) FILTER (WHERE city IS NULL) AS null_rows
FROM restaurants_master
UNION ALL
SELECT 'campaign_master' AS source_table, 'campaign_id' AS column_name,
       count(*) FILTER (WHERE campaign_id IS NULL) AS null_rows
FROM campaign_master
UNION ALL
SELECT 'campaign_master' AS source_table, 'campaign_name' AS column_name,
       count(*) FILTER (WHERE campaign_name IS NULL) AS null_rows
FROM campaign_master
UNION ALL
SELECT 'campaign_master' AS source_table, 'start_date' AS column_name,
       count(*) FILTER (WHERE start_date IS NULL) AS null_rows
FROM campaign_master
UNION ALL
SELECT 'order_transactions' AS source_table, 'order_id' AS column_name,
       count(*) FILTER (WHERE order_id IS NULL) AS null_rows
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS source_table, 'customer_id' AS column_name,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_rows
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS source_table, 'restaurant_id' AS column_name,
       count(*) FILTER (WHERE restaurant_id IS NULL) AS null_rows
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS source_table, 'driver_id' AS column_name,
       count(*) FILTER (WHERE driver_id IS NULL) AS null_rows
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS source_table, 'order_datetime' AS column_name,
       count(*) FILTER (WHERE order_datetime IS NULL) AS null_rows
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS source_table, 'total_amount' AS column_name,
       count(*) FILTER (WHERE total_amount IS NULL) AS null_rows
FROM order_transactions
UNION ALL
SELECT 'order_status_logs' AS source_table, 'log_id' AS column_name,
       count(*) FILTER (WHERE log_id IS NULL) AS null_rows
FROM order_status_logs
UNION ALL
SELECT 'order_status_logs' AS source_table, 'order_id' AS column_name,
       count(*) FILTER (WHERE order_id IS NULL) AS null_rows
FROM order_status_logs
UNION ALL
SELECT 'order_status_logs' AS source_table, 'status' AS column_name,
       count(*) FILTER (WHERE status IS NULL) AS null_rows
FROM order_status_logs
UNION ALL
SELECT 'order_status_logs' AS source_table, 'status_datetime' AS column_name,
       count(*) FILTER (WHERE status_datetime IS NULL) AS null_rows
FROM order_status_logs
UNION ALL
SELECT 'campaign_interactions' AS source_table, 'interaction_id' AS column_name,
       count(*) FILTER (WHERE interaction_id IS NULL) AS null_rows
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS source_table, 'campaign_id' AS column_name,
       count(*) FILTER (WHERE campaign_id IS NULL) AS null_rows
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS source_table, 'customer_id' AS column_name,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_rows
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS source_table, 'interaction_datetime' AS column_name,
       count(*) FILTER (WHERE interaction_datetime IS NULL) AS null_rows
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS source_table, 'event_type' AS column_name,
       count(*) FILTER (WHERE event_type IS NULL) AS null_rows
FROM campaign_interactions
UNION ALL
SELECT 'customer_app_sessions' AS source_table, 'session_id' AS column_name,
       count(*) FILTER (WHERE session_id IS NULL) AS null_rows
FROM customer_app_sessions
UNION ALL
SELECT 'customer_app_sessions' AS source_table, 'customer_id' AS column_name,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_rows
FROM customer_app_sessions
UNION ALL
SELECT 'customer_app_sessions' AS source_table, 'session_start' AS column_name,
       count(*) FILTER (WHERE session_start IS NULL) AS null_rows
FROM customer_app_sessions
UNION ALL
SELECT 'customer_app_sessions' AS source_table, 'session_end' AS column_name,
       count(*) FILTER (WHERE session_end IS NULL) AS null_rows
FROM customer_app_sessions
UNION ALL
SELECT 'driver_incentive_logs' AS source_table, 'log_id' AS column_name,
       count(*) FILTER (WHERE log_id IS NULL) AS null_rows
FROM driver_incentive_logs
UNION ALL
SELECT 'driver_incentive_logs' AS source_table, 'driver_id' AS column_name,
       count(*) FILTER (WHERE driver_id IS NULL) AS null_rows
FROM driver_incentive_logs
UNION ALL
SELECT 'driver_incentive_logs' AS source_table, 'bonus_amount' AS column_name,
       count(*) FILTER (WHERE bonus_amount IS NULL) AS null_rows
FROM driver_incentive_logs
UNION ALL
SELECT 'driver_incentive_logs' AS source_table, 'applied_date' AS column_name,
       count(*) FILTER (WHERE applied_date IS NULL) AS null_rows
FROM driver_incentive_logs
UNION ALL
SELECT 'support_tickets' AS source_table, 'ticket_id' AS column_name,
       count(*) FILTER (WHERE ticket_id IS NULL) AS null_rows
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS source_table, 'customer_id' AS column_name,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_rows
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS source_table, 'opened_datetime' AS column_name,
       count(*) FILTER (WHERE opened_datetime IS NULL) AS null_rows
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS source_table, 'status' AS column_name,
       count(*) FILTER (WHERE status IS NULL) AS null_rows
FROM support_tickets
UNION ALL
SELECT 'support_ticket_status_logs' AS source_table, 'log_id' AS column_name,
       count(*) FILTER (WHERE log_id IS NULL) AS null_rows
FROM support_ticket_status_logs
UNION ALL
SELECT 'support_ticket_status_logs' AS source_table, 'ticket_id' AS column_name,
       count(*) FILTER (WHERE ticket_id IS NULL) AS null_rows
FROM support_ticket_status_logs
UNION ALL
SELECT 'support_ticket_status_logs' AS source_table, 'status' AS column_name,
       count(*) FILTER (WHERE status IS NULL) AS null_rows
FROM support_ticket_status_logs
UNION ALL
SELECT 'support_ticket_status_logs' AS source_table, 'status_datetime' AS column_name,
       count(*) FILTER (WHERE status_datetime IS NULL) AS null_rows
FROM support_ticket_status_logs
