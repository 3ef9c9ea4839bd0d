WITH events AS (
    SELECT 'order_transactions' AS source_table, order_datetime AS ev, ingested_at
    FROM (SELECT DISTINCT * FROM order_transactions)
    UNION ALL
    SELECT 'order_status_logs', status_datetime, ingested_at
    FROM (SELECT DISTINCT * FROM order_status_logs)
    UNION ALL
    SELECT 'campaign_interactions', interaction_datetime, ingested_at
    FROM (SELECT DISTINCT * FROM campaign_interactions)
    UNION ALL
    SELECT 'customer_app_sessions', session_start, ingested_at
    FROM (SELECT DISTINCT * FROM customer_app_sessions)
    UNION ALL
    SELECT 'driver_incentive_logs', CAST(applied_date AS TIMESTAMP), ingested_at
    FROM (SELECT DISTINCT * FROM driver_incentive_logs)
    UNION ALL
    SELECT 'support_tickets', opened_datetime, ingested_at
    FROM (SELECT DISTINCT * FROM support_tickets)
    UNION ALL
    SELECT 'support_ticket_status_logs', status_datetime, ingested_at
    FROM (SELECT DISTINCT * FROM support_ticket_status_logs)
)
SELECT source_table, max(ev) AS max_event_time, max(ingested_at) AS max_ingested_at,
       count(*) AS row_count,
       count(*) FILTER (WHERE ingested_at > ev + INTERVAL 259200 SECOND) AS late_rows,
       count(*) FILTER (WHERE ingested_at > ev + INTERVAL 259200 SECOND)::DOUBLE / count(*)
           AS late_rate
FROM events GROUP BY source_table
