WITH effects AS (
    SELECT account_id,
           unnest(['tenure', 'monthly_charges', 'senior_citizen', 'contract']) AS feature,
           unnest([
               -0.04 * tenure, 0.015 * monthly_charges, 0.3 * senior_citizen,
               1.8 * (contract IS NOT DISTINCT FROM 'Month-to-month')::INT
           ]::DOUBLE[]) AS effect
    FROM subscribers
), centred AS (
    SELECT *, avg(effect) OVER (PARTITION BY feature) AS usual FROM effects
)
SELECT account_id, feature, sum(effect) OVER account - 2 AS margin, sum(usual) OVER account - 2 AS baseline,
       effect - usual AS shapley
FROM centred
WINDOW account AS (PARTITION BY account_id)
