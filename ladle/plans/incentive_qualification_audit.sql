WITH logs AS (
    SELECT * FROM driver_incentive_logs QUALIFY row_number() OVER (PARTITION BY log_id) = 1
)
SELECT incentive_program, count(*) AS logs,
       count(*) FILTER (WHERE actual_deliveries >= delivery_target) AS qualified_by_rule,
       count(*) FILTER (WHERE bonus_qualified) AS flagged_qualified,
       count(*) FILTER (WHERE bonus_qualified <> (actual_deliveries >= delivery_target))
           AS flag_mismatches,
       CAST(coalesce(sum(round(bonus_amount, 2)::DECIMAL(10,2)), 0) AS DECIMAL(20,2))
           AS bonus_total,
       CAST(coalesce(sum(round(bonus_amount, 2)::DECIMAL(10,2))
                     FILTER (WHERE actual_deliveries < delivery_target), 0) AS DECIMAL(20,2))
           AS bonus_to_unqualified
FROM logs GROUP BY incentive_program
