WITH edges AS (
    SELECT [round(edge, 9) FOR edge IN quantile_cont(tenure, [1 / 6, 2 / 6, 3 / 6, 4 / 6, 5 / 6])] AS edges
    FROM subscribers WHERE churn IS NOT NULL
),
described AS (
    SELECT subscribers.*, (1 + len([e FOR e IN edges IF e < tenure]))::VARCHAR AS tenure_bin,
           TRY_CAST(total_charges AS DOUBLE) AS total,
           CASE WHEN total > 0 AND isfinite(total) THEN ln(total) END AS log_total
    FROM subscribers, edges
),
levels AS (
    SELECT account_id, churn, name, level
    FROM described UNPIVOT INCLUDE NULLS (level FOR name IN (tenure_bin, contract, internet_service, payment_method))
),
dummies AS (
    SELECT name, level FROM levels WHERE churn IS NOT NULL AND level IS NOT NULL GROUP BY name, level
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY level) > 1
),
raw AS (
    SELECT account_id, churn, 'monthly_charges' AS feature, monthly_charges AS x FROM described
    UNION ALL
    SELECT account_id, churn, 'log_total', coalesce(log_total, avg(log_total) FILTER (churn IS NOT NULL) OVER ())
    FROM described
    UNION ALL
    SELECT account_id, churn, name || '=' || dummies.level, coalesce(levels.level = dummies.level, false)::INT
    FROM levels JOIN dummies USING (name)
),
scales AS (SELECT feature, avg(x) AS mean, stddev_samp(x) AS sd FROM raw WHERE churn IS NOT NULL GROUP BY ALL)
SELECT account_id, feature, coalesce((x - mean) / nullif(sd, 0), 0) AS value FROM raw LEFT JOIN scales USING (feature)
