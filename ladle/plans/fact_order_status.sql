SELECT DISTINCT log_id, order_id, status, status_datetime, updated_by,
       current_localtimestamp() AS dwh_load_dt
FROM order_status_logs
