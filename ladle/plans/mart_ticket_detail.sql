-- uses: fact_support_ticket
SELECT opened_datetime AS issue_datetime, CAST(opened_datetime AS DATE) AS issue_date, ticket_id,
       customer_id, driver_id, restaurant_id, issue_type, issue_sub_type,
       date_diff('hour', opened_datetime, resolved_datetime) AS resolution_time_hour,
       csat_score, compensation_amount,
       coalesce(lower(status) <> 'resolved', FALSE) AS is_unresolved,
       coalesce(compensation_amount > 0, FALSE) AS is_escalated_tickets
FROM fact_support_ticket
