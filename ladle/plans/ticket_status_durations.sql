WITH ev AS (
    SELECT *, lower(trim(status)) AS s FROM support_ticket_status_logs
    QUALIFY row_number() OVER (PARTITION BY log_id) = 1
), g AS (
    SELECT ticket_id,
           min(status_datetime) FILTER (WHERE s = 'open') AS opened_at,
           min(status_datetime) FILTER (WHERE s = 'resolved') AS first_resolved_at,
           max(status_datetime) FILTER (WHERE s = 'resolved') AS last_resolved_at,
           count(*) FILTER (WHERE s = 'reopened' AND status_datetime IS NOT NULL) AS reopen_count,
           count(*) AS event_count
    FROM ev GROUP BY ticket_id
)
SELECT *, CAST(floor(epoch_us(first_resolved_at - opened_at) / 60000000.0) AS BIGINT)
           AS minutes_to_first_resolution
FROM g
