WITH errors AS (
    SELECT 'order_transactions' AS source_table, order_id AS record_key, 'negative_amount' AS rule
    FROM order_transactions WHERE total_amount < 0
    UNION ALL
    SELECT 'order_transactions', order_id, 'end_before_start'
    FROM order_transactions WHERE delivery_datetime < pickup_datetime
    UNION ALL
    SELECT 'order_transactions', order_id, 'invalid_status'
    FROM order_transactions
    WHERE lower(trim(order_status)) NOT IN ('completed', 'canceled', 'failed')
    UNION ALL
    SELECT 'order_status_logs', log_id, 'invalid_status'
    FROM order_status_logs
    WHERE lower(trim(status)) NOT IN ('created', 'accepted', 'picked_up', 'completed', 'failed',
                                      'canceled')
    UNION ALL
    SELECT 'campaign_master', campaign_id, 'end_before_start'
    FROM campaign_master WHERE end_date < start_date
    UNION ALL
    SELECT 'customer_app_sessions', session_id, 'end_before_start'
    FROM customer_app_sessions WHERE session_end < session_start
    UNION ALL
    SELECT 'driver_incentive_logs', log_id, 'negative_amount'
    FROM driver_incentive_logs WHERE bonus_amount < 0
    UNION ALL
    SELECT 'driver_incentive_logs', log_id, 'flag_mismatch'
    FROM driver_incentive_logs WHERE bonus_qualified <> (actual_deliveries >= delivery_target)
    UNION ALL
    SELECT 'support_tickets', ticket_id, 'end_before_start'
    FROM support_tickets WHERE resolved_datetime < opened_datetime
    UNION ALL
    SELECT 'support_tickets', ticket_id, 'negative_amount'
    FROM support_tickets WHERE compensation_amount < 0
    UNION ALL
    SELECT 'support_tickets', ticket_id, 'score_out_of_range'
    FROM support_tickets WHERE csat_score < 1 OR csat_score > 5
    UNION ALL
    SELECT 'support_ticket_status_logs', log_id, 'invalid_status'
    FROM support_ticket_status_logs
    WHERE lower(trim(status)) NOT IN ('open', 'assigned', 'resolved', 'reopened')
)
SELECT DISTINCT source_table, record_key, rule FROM errors
