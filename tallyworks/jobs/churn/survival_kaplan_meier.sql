WITH labelled AS (SELECT *, churn = 'Yes' AS gone FROM subscribers WHERE churn IN ('Yes', 'No')),
counts AS (
    SELECT contract, tenure, sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC)::BIGINT AS at_risk,
           count(*) FILTER (gone) AS events, count(*) FILTER (NOT gone) AS censored
    FROM labelled GROUP BY contract, tenure
),
curves AS (
    SELECT *, product(1 - events / at_risk) OVER w AS survival, sum(events / at_risk) OVER w AS cum_hazard,
           sum(events / nullif(at_risk * (at_risk - events), 0)) OVER w AS v
    FROM counts WINDOW w AS (PARTITION BY contract ORDER BY tenure)
)
SELECT * EXCLUDE (v), if(survival > 0, survival * exp(-1.959964 * sqrt(v)), NULL) AS ci_low,
       if(survival > 0, least(survival * exp(1.959964 * sqrt(v)), 1), NULL) AS ci_high,
       min(tenure) FILTER (round(survival, 12) <= 0.5) OVER whole AS median_tenure,
       if(tenure >= 6, survival / nullif(coalesce(arg_max(survival, tenure) FILTER (tenure <= 6) OVER whole, 1), 0),
          NULL) AS survival_given_6
FROM curves WINDOW whole AS (PARTITION BY contract)
