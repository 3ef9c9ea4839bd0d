-- uses: mart_ticket_detail, dim_drivers
WITH c AS (
    SELECT driver_id, min(issue_datetime) AS first_complaint_at, count(*) AS complaint_count
    FROM mart_ticket_detail
    WHERE driver_id IS NOT NULL AND issue_datetime IS NOT NULL AND issue_type <> 'payment'
    GROUP BY 1
), rated AS (
    SELECT c.driver_id, c.first_complaint_at, c.complaint_count,
       (SELECT max(d.driver_rating) FROM dim_drivers d
         WHERE d.driver_id = c.driver_id AND d.effective_start <= c.first_complaint_at
           AND c.first_complaint_at < d.effective_end) AS rating_before,
       (SELECT max(d.driver_rating) FROM dim_drivers d
         WHERE d.driver_id = c.driver_id AND d.effective_end = TIMESTAMP '9999-12-31 00:00:00')
           AS rating_now
FROM c
)
SELECT *, rating_now - rating_before AS rating_change FROM rated
