WITH loans AS (
    SELECT sk_id_curr, loan_id, min(reporting_month) AS opened, max(delinquency_status) AS worst
    FROM loan_performance GROUP BY ALL
)
SELECT sk_id_curr, defaulted, name_contract_type, count(*) AS loans,
       avg(opened - application_date) AS mean_days_credit, max(worst) AS worst_status
FROM loan_applications JOIN loans USING (sk_id_curr) GROUP BY ALL
