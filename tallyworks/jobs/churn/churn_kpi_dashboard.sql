WITH labelled AS (SELECT *, churn = 'Yes' AS gone FROM subscribers WHERE churn IN ('Yes', 'No')),
faceted AS (
    SELECT coalesce(COLUMNS('^(contract|payment_method|tech_support)$'), 'Unknown'), gone, monthly_charges,
           CASE WHEN tenure < 12 THEN '0-1' WHEN tenure < 24 THEN '1-2' WHEN tenure < 36 THEN '2-3'
                WHEN tenure < 48 THEN '3-4' WHEN tenure < 60 THEN '4-5' ELSE '5+' END AS tenure_range,
           CASE WHEN monthly_charges < 20 THEN '0-20' WHEN monthly_charges < 50 THEN '20-50'
                WHEN monthly_charges < 100 THEN '50-100' ELSE '100+' END AS charge_range
    FROM labelled
),
cubed AS (
    SELECT contract, payment_method, tech_support, tenure_range, charge_range, count(*) AS customers,
           count(*) FILTER (gone) AS churned, sum(monthly_charges) AS revenue,
           sum(if(gone, monthly_charges, 0)) AS lost_revenue
    FROM faceted GROUP BY CUBE (contract, payment_method, tech_support, tenure_range, charge_range)
)
SELECT coalesce(COLUMNS('contract|method|support|range'), 'All'), customers, churned, churned / customers AS churn_rate,
       revenue, lost_revenue, lost_revenue / nullif(revenue, 0) AS lost_share
FROM cubed WHERE customers > 0
