WITH rows AS (
    SELECT DISTINCT * FROM customers_master
), compared AS (
    SELECT *,
           lag(extracted_at) OVER w AS prev_extract,
           lag(customer_segment) OVER w AS prev_segment,
           lag(status) OVER w AS prev_status,
           lag(preferred_device) OVER w AS prev_device
    FROM rows
    WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
), opened AS (
    SELECT * FROM compared
    WHERE prev_extract IS NULL
       OR prev_segment IS DISTINCT FROM customer_segment
       OR prev_status IS DISTINCT FROM status
       OR prev_device IS DISTINCT FROM preferred_device
)
SELECT md5(CAST(customer_id AS VARCHAR) || '|' || CAST(extracted_at AS VARCHAR)) AS scd_id,
       customer_id, signup_date, customer_segment, status, referral_source, birth_year, gender,
       preferred_device, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to
FROM opened
