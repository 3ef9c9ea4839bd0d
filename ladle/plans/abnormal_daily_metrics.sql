WITH copies AS (
    SELECT 'order_transactions' AS source_table, CAST(ingested_at AS DATE) AS day, count(*) AS n FROM order_transactions GROUP BY order_transactions, ingested_at
    UNION ALL
    SELECT 'order_status_logs' AS source_table, CAST(ingested_at AS DATE) AS day, count(*) AS n FROM order_status_logs GROUP BY order_status_logs, ingested_at
    UNION ALL
    SELECT 'campaign_interactions' AS source_table, CAST(ingested_at AS DATE) AS day, count(*) AS n FROM campaign_interactions GROUP BY campaign_interactions, ingested_at
    UNION ALL
    SELECT 'customer_app_sessions' AS source_table, CAST(ingested_at AS DATE) AS day, count(*) AS n FROM customer_app_sessions GROUP BY customer_app_sessions, ingested_at
    UNION ALL
    SELECT 'driver_incentive_logs' AS source_table, CAST(ingested_at AS DATE) AS day, count(*) AS n FROM driver_incentive_logs GROUP BY driver_incentive_logs, ingested_at
    UNION ALL
    SELECT 'support_tickets' AS source_table, CAST(ingested_at AS DATE) AS day, count(*) AS n FROM support_tickets GROUP BY support_tickets, ingested_at
    UNION ALL
    SELECT 'support_ticket_status_logs' AS source_table, CAST(ingested_at AS DATE) AS day, count(*) AS n FROM support_ticket_status_logs GROUP BY support_ticket_status_logs, ingested_at
), found AS (
    SELECT source_table, day, CAST(sum(n) AS BIGINT) AS landed, CAST(sum(n) - count(*) AS BIGINT) AS repeats FROM copies GROUP BY 1, 2
), calendar AS (
    SELECT source_table, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM found GROUP BY 1
), metrics AS (
    SELECT source_table, day, 'rows' AS metric, coalesce(landed, 0) AS value FROM calendar LEFT JOIN found USING (source_table, day)
    UNION ALL
    SELECT source_table, day, 'repeats', coalesce(repeats, 0) FROM calendar LEFT JOIN found USING (source_table, day)
), watched AS (
    SELECT *, count(*) OVER before AS days, sum(value) OVER before AS s, sum(value::HUGEINT * value) OVER before AS q
    FROM metrics WINDOW before AS (PARTITION BY source_table, metric ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT source_table, day, metric, value, CASE WHEN days = 28 THEN s / 28 END AS expected,
       CASE WHEN days = 28 THEN (28 * value - s) * (28 * value - s) > 9 * (28 * q - s * s) END AS abnormal
FROM watched
