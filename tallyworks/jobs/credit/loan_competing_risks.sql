WITH spans AS (
    SELECT loan_id, min(reporting_month) AS opened,
           coalesce(min(reporting_month) FILTER (zero_balance_code IS NOT NULL), max(reporting_month)) AS ended,
           arg_min(zero_balance_code, reporting_month) FILTER (zero_balance_code IS NOT NULL) AS code
    FROM loan_performance GROUP BY loan_id
),
counts AS (
    SELECT year(opened)::INT AS vintage, date_diff('month', opened, ended)::INT + 1 AS duration, count(*) AS leaving,
           count(*) FILTER (code = '01') AS prepaid, count(*) FILTER (code != '01') AS written_off,
           count(*) FILTER (code IS NULL) AS censored
    FROM spans GROUP BY ALL
),
risks AS (SELECT *, sum(leaving) OVER (PARTITION BY vintage ORDER BY duration DESC)::BIGINT AS at_risk FROM counts),
curves AS (
    SELECT *, 1 - (prepaid + written_off) / at_risk AS staying, product(staying) OVER w AS survival,
           coalesce(product(staying) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS earlier
    FROM risks WINDOW w AS (PARTITION BY vintage ORDER BY duration)
)
SELECT vintage, duration, at_risk, prepaid, written_off, censored, survival,
       sum(earlier * prepaid / at_risk) OVER so_far AS incidence_prepaid,
       sum(earlier * written_off / at_risk) OVER so_far AS incidence_written_off
FROM curves WINDOW so_far AS (PARTITION BY vintage ORDER BY duration)
