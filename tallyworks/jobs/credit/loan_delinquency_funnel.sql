WITH rolled AS (
    SELECT *, avg(delinquency_status) OVER (PARTITION BY loan_id ORDER BY reporting_month ROWS 3 PRECEDING) AS rolling
    FROM (SELECT DISTINCT * FROM loan_performance)
),
labelled AS (
    SELECT min(sk_id_curr) AS sk_id_curr, coalesce(max(rolling) >= 3, false)::INT AS bad FROM rolled GROUP BY loan_id
),
observed AS (FROM labelled JOIN loan_applications USING (sk_id_curr)),
numbers AS (
    SELECT bad, feature, coalesce(x, median(x) OVER (PARTITION BY feature)) AS x
    FROM observed UNPIVOT INCLUDE NULLS (
        x FOR feature IN (amt_credit, amt_income_total, days_birth, ext_source_2, ext_source_3))
),
texts AS (
    SELECT bad, feature, x
    FROM observed UNPIVOT INCLUDE NULLS (x FOR feature IN (name_contract_type, name_education_type, occupation_type))
),
modes AS (
    SELECT feature, x AS usual FROM texts WHERE x IS NOT NULL GROUP BY feature, x
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, x) = 1
),
binned AS (
    SELECT bad, feature, 'q' || (1 + (q[1] < x)::INT + (q[2] < x)::INT + (q[3] < x)::INT) AS bin
    FROM (SELECT *, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY feature) AS q FROM numbers)
    WHERE x IS NOT NULL
    UNION ALL
    SELECT bad, feature,
           if(100 * count(*) OVER (PARTITION BY feature, coalesce(x, usual)) < count(*) OVER (PARTITION BY feature),
              'other', coalesce(x, usual))
    FROM texts JOIN modes USING (feature)
),
flags AS (
    SELECT feature, bins.bin, (binned.bin = bins.bin)::INT AS inside, bad
    FROM binned JOIN (SELECT DISTINCT feature, bin FROM binned) bins USING (feature)
)
SELECT feature, bin, sum(inside)::BIGINT AS loans, sum(inside * bad)::BIGINT AS bad_loans,
       nullif(corr(inside, bad), 'NaN') AS correlation
FROM flags GROUP BY ALL
