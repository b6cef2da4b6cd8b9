WITH spans AS (
    SELECT loan_id, min(reporting_month) AS opened,
           coalesce(min(reporting_month) FILTER (zero_balance_code IS NOT NULL), max(reporting_month)) AS ended,
           min(reporting_month) FILTER (delinquency_status >= 1) AS behind,
           arg_min(zero_balance_code, reporting_month) FILTER (zero_balance_code IS NOT NULL) AS code
    FROM loan_performance GROUP BY loan_id
),
loans AS (
    SELECT loan_id, date_diff('month', opened, ended)::INT + 1 AS duration,
           date_diff('month', opened, behind)::INT + 1 AS change, coalesce(code = '09', false)::INT AS lost,
           coalesce(change < duration, false) AS divided
    FROM spans
)
SELECT 'episodes' AS analysis, loan_id, 0 AS start, if(divided, change, duration) AS stop, 0 AS delinquent,
       if(divided, 0, lost) AS event
FROM loans
UNION ALL
SELECT 'episodes', loan_id, change, duration, 1, lost FROM loans WHERE divided
UNION ALL
SELECT 'landmark', loan_id, 0, duration - 3, coalesce(change <= 3, false)::INT, lost FROM loans WHERE duration >= 3
