-- uses: orders_latest_version
WITH logs AS (SELECT DISTINCT * FROM driver_incentive_logs),
done AS (
    SELECT driver_id, CAST(order_datetime AS DATE) AS d, lower(trim(order_status)) = 'completed' AS ok,
           CASE WHEN delivery_datetime >= order_datetime
                THEN date_diff('microsecond', order_datetime, delivery_datetime) / 60000000 END AS minutes
    FROM orders_latest_version WHERE driver_id IS NOT NULL AND order_datetime IS NOT NULL
), tagged AS (
    SELECT p.incentive_program AS program, o.* FROM done o
    JOIN (SELECT DISTINCT incentive_program, driver_id, applied_date FROM logs) p ON p.driver_id = o.driver_id AND p.applied_date = o.d
    UNION ALL
    SELECT NULL, o.* FROM done o
    WHERE NOT EXISTS (SELECT 1 FROM logs l WHERE l.driver_id = o.driver_id AND l.applied_date = o.d)
), per AS (
    SELECT program, driver_id, count(DISTINCT d) AS days, count(*) FILTER (WHERE ok) / count(DISTINCT d) AS completed,
           avg(minutes) FILTER (WHERE ok) AS minutes
    FROM tagged GROUP BY 1, 2
), both_kinds AS (
    SELECT a.program, a.driver_id, a.days, a.completed AS cp, b.completed AS cq, a.minutes AS mp, b.minutes AS mq
    FROM per a JOIN per b ON a.driver_id = b.driver_id AND a.program IS NOT NULL AND b.program IS NULL
), bonus AS (
    SELECT l.incentive_program AS program, sum(CAST(round(bonus_amount * 100) / 100 AS DECIMAL(10,2))) AS total
    FROM logs l JOIN both_kinds k ON k.program = l.incentive_program AND k.driver_id = l.driver_id
    WHERE EXISTS (SELECT 1 FROM done o WHERE o.driver_id = l.driver_id AND o.d = l.applied_date) GROUP BY 1
)
SELECT p.incentive_program, count(k.driver_id) AS drivers, CAST(coalesce(sum(days), 0) AS BIGINT) AS program_days,
       avg(cp) AS completed_program, avg(cq) AS completed_plain, avg(mp) FILTER (WHERE mq IS NOT NULL) AS minutes_program,
       avg(mq) FILTER (WHERE mp IS NOT NULL) AS minutes_plain, CAST(coalesce(any_value(b.total), 0) AS DECIMAL(20,2)) AS bonus_total
FROM (SELECT DISTINCT incentive_program FROM logs) p
LEFT JOIN both_kinds k ON k.program = p.incentive_program LEFT JOIN bonus b ON b.program = p.incentive_program
GROUP BY 1
