WITH rolled AS (
    SELECT *, avg(delinquency_status) OVER (PARTITION BY loan_id ORDER BY reporting_month ROWS 3 PRECEDING) AS rolling
    FROM (SELECT DISTINCT * FROM loan_performance)
)
SELECT loan_id, count(*) AS months, max(rolling) AS worst_rolling, coalesce(max(rolling) >= 3, false)::INT AS target,
       min(reporting_month) FILTER (rolling >= 3) AS first_bad_month
FROM rolled GROUP BY loan_id
