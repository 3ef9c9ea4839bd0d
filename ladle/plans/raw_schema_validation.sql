SELECT 'customers_master' AS table_name, 'customer_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_count
FROM customers_master
UNION ALL
SELECT 'customers_master' AS table_name, 'signup_date' AS column_name, 'date' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE signup_date IS NULL) AS null_count
FROM customers_master
UNION ALL
SELECT 'customers_master' AS table_name, 'customer_segment' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE customer_segment IS NULL) AS null_count
FROM customers_master
UNION ALL
SELECT 'customers_master' AS table_name, 'status' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count
FROM customers_master
UNION ALL
SELECT 'customers_master' AS table_name, 'referral_source' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE referral_source IS NULL) AS null_count
FROM customers_master
UNION ALL
SELECT 'customers_master' AS table_name, 'birth_year' AS column_name, 'int' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE birth_year IS NULL) AS null_count
FROM customers_master
UNION ALL
SELECT 'customers_master' AS table_name, 'gender' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE gender IS NULL) AS null_count
FROM customers_master
UNION ALL
SELECT 'customers_master' AS table_name, 'preferred_device' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE preferred_device IS NULL) AS null_count
FROM customers_master
UNION ALL
SELECT 'customers_master' AS table_name, 'extracted_at' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE extracted_at IS NULL) AS null_count
FROM customers_master
UNION ALL
SELECT 'drivers_master' AS table_name, 'driver_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE driver_id IS NULL) AS null_count
FROM drivers_master
UNION ALL
SELECT 'drivers_master' AS table_name, 'join_date' AS column_name, 'date' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE join_date IS NULL) AS null_count
FROM drivers_master
UNION ALL
SELECT 'drivers_master' AS table_name, 'vehicle_type' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE vehicle_type IS NULL) AS null_count
FROM drivers_master
UNION ALL
SELECT 'drivers_master' AS table_name, 'region' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE region IS NULL) AS null_count
FROM drivers_master
UNION ALL
SELECT 'drivers_master' AS table_name, 'active_status' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE active_status IS NULL) AS null_count
FROM drivers_master
UNION ALL
SELECT 'drivers_master' AS table_name, 'driver_rating' AS column_name, 'double' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE driver_rating IS NULL) AS null_count
FROM drivers_master
UNION ALL
SELECT 'drivers_master' AS table_name, 'bonus_tier' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE bonus_tier IS NULL) AS null_count
FROM drivers_master
UNION ALL
SELECT 'drivers_master' AS table_name, 'extracted_at' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE extracted_at IS NULL) AS null_count
FROM drivers_master
UNION ALL
SELECT 'restaurants_master' AS table_name, 'restaurant_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE restaurant_id IS NULL) AS null_count
FROM restaurants_master
UNION ALL
SELECT 'restaurants_master' AS table_name, 'name' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE name IS NULL) AS null_count
FROM restaurants_master
UNION ALL
SELECT 'restaurants_master' AS table_name, 'category' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE category IS NULL) AS null_count
FROM restaurants_master
UNION ALL
SELECT 'restaurants_master' AS table_name, 'city' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE city IS NULL) AS null_count
FROM restaurants_master
UNION ALL
SELECT 'restaurants_master' AS table_name, 'average_rating' AS column_name, 'double' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE average_rating IS NULL) AS null_count
FROM restaurants_master
UNION ALL
SELECT 'restaurants_master' AS table_name, 'active_status' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE active_status IS NULL) AS null_count
FROM restaurants_master
UNION ALL
SELECT 'restaurants_master' AS table_name, 'prep_time_min' AS column_name, 'int' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE prep_time_min IS NULL) AS null_count
FROM restaurants_master
UNION ALL
SELECT 'campaign_master' AS table_name, 'campaign_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE campaign_id IS NULL) AS null_count
FROM campaign_master
UNION ALL
SELECT 'campaign_master' AS table_name, 'campaign_name' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE campaign_name IS NULL) AS null_count
FROM campaign_master
UNION ALL
SELECT 'campaign_master' AS table_name, 'start_date' AS column_name, 'date' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE start_date IS NULL) AS null_count
FROM campaign_master
UNION ALL
SELECT 'campaign_master' AS table_name, 'end_date' AS column_name, 'date' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE end_date IS NULL) AS null_count
FROM campaign_master
UNION ALL
SELECT 'campaign_master' AS table_name, 'campaign_type' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE campaign_type IS NULL) AS null_count
FROM campaign_master
UNION ALL
SELECT 'campaign_master' AS table_name, 'objective' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE objective IS NULL) AS null_count
FROM campaign_master
UNION ALL
SELECT 'campaign_master' AS table_name, 'channel' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE channel IS NULL) AS null_count
FROM campaign_master
UNION ALL
SELECT 'campaign_master' AS table_name, 'budget' AS column_name, 'double' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE budget IS NULL) AS null_count
FROM campaign_master
UNION ALL
SELECT 'campaign_master' AS table_name, 'cost_model' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE cost_model IS NULL) AS null_count
FROM campaign_master
UNION ALL
SELECT 'campaign_master' AS table_name, 'targeting_strategy' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE targeting_strategy IS NULL) AS null_count
FROM campaign_master
UNION ALL
SELECT 'campaign_master' AS table_name, 'is_active' AS column_name, 'boolean' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE is_active IS NULL) AS null_count
FROM campaign_master
UNION ALL
SELECT 'order_transactions' AS table_name, 'order_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS table_name, 'customer_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS table_name, 'restaurant_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE restaurant_id IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS table_name, 'driver_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE driver_id IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS table_name, 'order_datetime' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE order_datetime IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS table_name, 'pickup_datetime' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE pickup_datetime IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS table_name, 'delivery_datetime' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE delivery_datetime IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS table_name, 'order_status' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE order_status IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS table_name, 'delivery_zone' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE delivery_zone IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS table_name, 'total_amount' AS column_name, 'decimal(10,2)' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE total_amount IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS table_name, 'payment_method' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE payment_method IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS table_name, 'is_late_delivery' AS column_name, 'boolean' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE is_late_delivery IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS table_name, 'delivery_distance_km' AS column_name, 'double' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE delivery_distance_km IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_transactions' AS table_name, 'ingested_at' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count
FROM order_transactions
UNION ALL
SELECT 'order_status_logs' AS table_name, 'log_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE log_id IS NULL) AS null_count
FROM order_status_logs
UNION ALL
SELECT 'order_status_logs' AS table_name, 'order_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS null_count
FROM order_status_logs
UNION ALL
SELECT 'order_status_logs' AS table_name, 'status' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count
FROM order_status_logs
UNION ALL
SELECT 'order_status_logs' AS table_name, 'status_datetime' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE status_datetime IS NULL) AS null_count
FROM order_status_logs
UNION ALL
SELECT 'order_status_logs' AS table_name, 'updated_by' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE updated_by IS NULL) AS null_count
FROM order_status_logs
UNION ALL
SELECT 'order_status_logs' AS table_name, 'ingested_at' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count
FROM order_status_logs
UNION ALL
SELECT 'campaign_interactions' AS table_name, 'interaction_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE interaction_id IS NULL) AS null_count
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS table_name, 'campaign_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE campaign_id IS NULL) AS null_count
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS table_name, 'customer_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_count
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS table_name, 'interaction_datetime' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE interaction_datetime IS NULL) AS null_count
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS table_name, 'event_type' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE event_type IS NULL) AS null_count
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS table_name, 'platform' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE platform IS NULL) AS null_count
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS table_name, 'device_type' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE device_type IS NULL) AS null_count
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS table_name, 'ad_cost' AS column_name, 'double' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE ad_cost IS NULL) AS null_count
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS table_name, 'order_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS null_count
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS table_name, 'is_new_customer' AS column_name, 'boolean' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE is_new_customer IS NULL) AS null_count
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS table_name, 'revenue' AS column_name, 'double' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE revenue IS NULL) AS null_count
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS table_name, 'session_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE session_id IS NULL) AS null_count
FROM campaign_interactions
UNION ALL
SELECT 'campaign_interactions' AS table_name, 'ingested_at' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count
FROM campaign_interactions
UNION ALL
SELECT 'customer_app_sessions' AS table_name, 'session_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE session_id IS NULL) AS null_count
FROM customer_app_sessions
UNION ALL
SELECT 'customer_app_sessions' AS table_name, 'customer_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_count
FROM customer_app_sessions
UNION ALL
SELECT 'customer_app_sessions' AS table_name, 'session_start' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE session_start IS NULL) AS null_count
FROM customer_app_sessions
UNION ALL
SELECT 'customer_app_sessions' AS table_name, 'session_end' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE session_end IS NULL) AS null_count
FROM customer_app_sessions
UNION ALL
SELECT 'customer_app_sessions' AS table_name, 'device_type' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE device_type IS NULL) AS null_count
FROM customer_app_sessions
UNION ALL
SELECT 'customer_app_sessions' AS table_name, 'os_version' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE os_version IS NULL) AS null_count
FROM customer_app_sessions
UNION ALL
SELECT 'customer_app_sessions' AS table_name, 'app_version' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE app_version IS NULL) AS null_count
FROM customer_app_sessions
UNION ALL
SELECT 'customer_app_sessions' AS table_name, 'location' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE location IS NULL) AS null_count
FROM customer_app_sessions
UNION ALL
SELECT 'customer_app_sessions' AS table_name, 'ingested_at' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count
FROM customer_app_sessions
UNION ALL
SELECT 'driver_incentive_logs' AS table_name, 'log_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE log_id IS NULL) AS null_count
FROM driver_incentive_logs
UNION ALL
SELECT 'driver_incentive_logs' AS table_name, 'driver_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE driver_id IS NULL) AS null_count
FROM driver_incentive_logs
UNION ALL
SELECT 'driver_incentive_logs' AS table_name, 'incentive_program' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE incentive_program IS NULL) AS null_count
FROM driver_incentive_logs
UNION ALL
SELECT 'driver_incentive_logs' AS table_name, 'bonus_amount' AS column_name, 'double' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE bonus_amount IS NULL) AS null_count
FROM driver_incentive_logs
UNION ALL
SELECT 'driver_incentive_logs' AS table_name, 'applied_date' AS column_name, 'date' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE applied_date IS NULL) AS null_count
FROM driver_incentive_logs
UNION ALL
SELECT 'driver_incentive_logs' AS table_name, 'delivery_target' AS column_name, 'int' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE delivery_target IS NULL) AS null_count
FROM driver_incentive_logs
UNION ALL
SELECT 'driver_incentive_logs' AS table_name, 'actual_deliveries' AS column_name, 'int' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE actual_deliveries IS NULL) AS null_count
FROM driver_incentive_logs
UNION ALL
SELECT 'driver_incentive_logs' AS table_name, 'bonus_qualified' AS column_name, 'boolean' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE bonus_qualified IS NULL) AS null_count
FROM driver_incentive_logs
UNION ALL
SELECT 'driver_incentive_logs' AS table_name, 'region' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE region IS NULL) AS null_count
FROM driver_incentive_logs
UNION ALL
SELECT 'driver_incentive_logs' AS table_name, 'ingested_at' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count
FROM driver_incentive_logs
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE ticket_id IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'order_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'customer_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'driver_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE driver_id IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'restaurant_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE restaurant_id IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'issue_type' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE issue_type IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'issue_sub_type' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE issue_sub_type IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'channel' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE channel IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'opened_datetime' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE opened_datetime IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'resolved_datetime' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE resolved_datetime IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'status' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'csat_score' AS column_name, 'int' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE csat_score IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'compensation_amount' AS column_name, 'double' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE compensation_amount IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'resolved_by_agent_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE resolved_by_agent_id IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'ingested_at' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count
FROM support_tickets
UNION ALL
SELECT 'support_ticket_status_logs' AS table_name, 'log_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE log_id IS NULL) AS null_count
FROM support_ticket_status_logs
UNION ALL
SELECT 'support_ticket_status_logs' AS table_name, 'ticket_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE ticket_id IS NULL) AS null_count
FROM support_ticket_status_logs
UNION ALL
SELECT 'support_ticket_status_logs' AS table_name, 'status' AS column_name, 'string' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count
FROM support_ticket_status_logs
UNION ALL
SELECT 'support_ticket_status_logs' AS table_name, 'status_datetime' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE status_datetime IS NULL) AS null_count
FROM support_ticket_status_logs
UNION ALL
SELECT 'support_ticket_status_logs' AS table_name, 'agent_id' AS column_name, 'bigint' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE agent_id IS NULL) AS null_count
FROM support_ticket_status_logs
UNION ALL
SELECT 'support_ticket_status_logs' AS table_name, 'ingested_at' AS column_name, 'timestamp_ntz' AS spark_type,
       count(*) AS row_count, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count
FROM support_ticket_status_logs
