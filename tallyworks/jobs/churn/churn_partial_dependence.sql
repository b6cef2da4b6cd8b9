WITH tenures AS (SELECT unnest([1, 3, 6, 9, 12, 18, 24, 36, 48, 60]) AS set_tenure),
choices AS (SELECT DISTINCT contract AS set_contract FROM subscribers UNION SELECT '(own)'),
predicted AS (
    SELECT set_tenure, set_contract,
           -2 - 0.04 * set_tenure + 0.015 * monthly_charges + 0.3 * senior_citizen
              + if(if(set_contract = '(own)', contract, set_contract) = 'Month-to-month', 1.8, 0) AS z,
           1 / (1 + exp(-z)) AS p
    FROM subscribers, tenures, choices
)
SELECT set_tenure, set_contract, avg(p) AS mean_p, quantile_cont(p, 0.1) AS p10, quantile_cont(p, 0.9) AS p90,
       avg(p) - first_value(avg(p)) OVER (PARTITION BY set_contract ORDER BY set_tenure) AS centred
FROM predicted GROUP BY set_tenure, set_contract
