SELECT 'order_transactions.restaurant_id' AS child_column, restaurant_id AS key_value, count(*) AS child_rows
FROM order_transactions
WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants_master WHERE restaurant_id IS NOT NULL)
GROUP BY restaurant_id
UNION ALL
SELECT 'order_status_logs.order_id' AS child_column, order_id AS key_value, count(*) AS child_rows
FROM order_status_logs
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_transactions WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'support_tickets.order_id' AS child_column, order_id AS key_value, count(*) AS child_rows
FROM support_tickets
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_transactions WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'support_tickets.restaurant_id' AS child_column, restaurant_id AS key_value, count(*) AS child_rows
FROM support_tickets
WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants_master WHERE restaurant_id IS NOT NULL)
GROUP BY restaurant_id
UNION ALL
SELECT 'support_ticket_status_logs.ticket_id' AS child_column, ticket_id AS key_value, count(*) AS child_rows
FROM support_ticket_status_logs
WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM support_tickets WHERE ticket_id IS NOT NULL)
GROUP BY ticket_id
UNION ALL
SELECT 'campaign_interactions.campaign_id' AS child_column, campaign_id AS key_value, count(*) AS child_rows
FROM campaign_interactions
WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaign_master WHERE campaign_id IS NOT NULL)
GROUP BY campaign_id
