SELECT DISTINCT log_id, ticket_id, status, status_datetime, agent_id,
       current_localtimestamp() AS dwh_load_dt
FROM support_ticket_status_logs
