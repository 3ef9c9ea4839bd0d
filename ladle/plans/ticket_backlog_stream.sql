WITH ev AS (
    SELECT * FROM support_ticket_status_logs WHERE status_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id) = 1
), current AS (
    SELECT ticket_id, lower(trim(arg_max(status, (status_datetime, log_id)))) AS status,
           max(status_datetime) AS since
    FROM ev GROUP BY ticket_id
)
SELECT status, count(*) AS tickets, min(since) AS oldest_since FROM current GROUP BY status
