-- uses: mart_ticket_detail
SELECT issue_date, issue_type, count(DISTINCT ticket_id) AS issue_volume,
       round(sum(resolution_time_hour)::DOUBLE / count(resolution_time_hour), 2)::DECIMAL(10,2)
           AS avg_resolution_time_hour,
       count(*) FILTER (WHERE is_unresolved) AS unresolved_volume,
       count(*) FILTER (WHERE is_escalated_tickets) AS escalated_tickets_volume,
       CAST(sum(compensation_amount) AS DECIMAL(20,2)) AS total_refund,
       round(sum(compensation_amount)::DOUBLE / count(compensation_amount), 2)::DECIMAL(10,2)
           AS avg_refund_per_ticket,
       round(count(*) FILTER (WHERE is_escalated_tickets)::DOUBLE
             / nullif(count(DISTINCT ticket_id), 0) * 100, 2)::DECIMAL(10,2)
           AS percent_escalation_rate
FROM mart_ticket_detail GROUP BY 1, 2
