WITH days AS (
    SELECT DISTINCT 'order_transactions' AS source_table, CAST(order_datetime AS DATE) AS d
    FROM order_transactions
    UNION
    SELECT 'order_status_logs', CAST(status_datetime AS DATE) FROM order_status_logs
    UNION
    SELECT 'campaign_interactions', CAST(interaction_datetime AS DATE) FROM campaign_interactions
    UNION
    SELECT 'customer_app_sessions', CAST(session_start AS DATE) FROM customer_app_sessions
    UNION
    SELECT 'driver_incentive_logs', applied_date FROM driver_incentive_logs
    UNION
    SELECT 'support_tickets', CAST(opened_datetime AS DATE) FROM support_tickets
    UNION
    SELECT 'support_ticket_status_logs', CAST(status_datetime AS DATE)
    FROM support_ticket_status_logs
), known AS (
    SELECT * FROM days WHERE d IS NOT NULL
), calendar AS (
    SELECT source_table, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d
    FROM known GROUP BY source_table
)
SELECT c.source_table, c.d AS missing_date
FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.source_table = c.source_table AND k.d = c.d)
