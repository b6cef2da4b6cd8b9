WITH labelled AS (SELECT *, churn = 'Yes' AS gone FROM subscribers WHERE churn IN ('Yes', 'No')),
weighted AS (
    SELECT *, unnest(range(20, 121, 5))::INT AS charge, exp(-0.5 * ((monthly_charges - charge) / 10) ^ 2) AS w
    FROM labelled
),
counts AS (
    SELECT contract, charge, tenure, sum(w) AS leaving, sum(if(gone, w, 0)) AS events,
           sum(sum(w)) OVER (PARTITION BY contract, charge ORDER BY tenure DESC) AS at_risk
    FROM weighted GROUP BY contract, charge, tenure
),
curves AS (
    SELECT *, product(1 - events / nullif(at_risk, 0)) OVER (PARTITION BY contract, charge ORDER BY tenure) AS survival
    FROM counts
)
SELECT contract, charge, sum(leaving) AS total_weight,
       coalesce(arg_max(survival, tenure) FILTER (tenure <= 12), 1) AS survival_12,
       min(tenure) FILTER (round(survival, 12) <= 0.5) AS median_tenure
FROM curves GROUP BY ALL
