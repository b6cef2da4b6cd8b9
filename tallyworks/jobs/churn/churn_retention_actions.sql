WITH matched AS (
    SELECT *, online_backup = 'No' AND online_security = 'No' AND device_protection = 'No' AND tech_support = 'No'
                  AND streaming_movies = 'No' AS bare,
           concat_ws(',', if(tenure <= 9, 'first_year', NULL),
                     if(tenure > 9 OR contract = 'Month-to-month', 'annual_contract', NULL),
                     if(tenure > 12 AND internet_service = 'No', 'internet', NULL),
                     if(tenure > 18 AND monthly_charges > 50, 'discount', NULL),
                     if(tenure > 12 AND contract != 'Month-to-month' AND (bare OR phone_service = 'No'),
                        'services', NULL)) AS all_actions
    FROM subscribers
)
SELECT account_id, split_part(all_actions, ',', 1) AS main_action, all_actions,
       CASE WHEN (bare AND internet_service = 'DSL') OR phone_service = 'No' THEN 'services'
            WHEN internet_service = 'Fiber optic' THEN 'support' WHEN internet_service = 'No' THEN 'internet'
            ELSE 'maintain' END AS commercial_action,
       if(lower(payment_method) IN ('mailed check', 'electronic check'), 'automatic_payment', 'maintain')
           AS financial_action
FROM matched
