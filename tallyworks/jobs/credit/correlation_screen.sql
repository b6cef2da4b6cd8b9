WITH numbers AS (
    SELECT sk_id_curr, COLUMNS('^(defaulted|cnt_|amt_|days_|own_|flag_|region_|ext_)')::DOUBLE FROM loan_applications
),
cells AS (FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (* EXCLUDE (sk_id_curr)))),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
           nullif(corr(a.x, b.x), 'NaN') AS correlation
    FROM cells a JOIN cells b USING (sk_id_curr) WHERE a.column_name != b.column_name GROUP BY ALL
),
redundancy AS (
    SELECT column_a AS name, round(avg(abs(correlation)), 12) AS mean
    FROM pairs WHERE 'defaulted' NOT IN (column_a, column_b) GROUP BY ALL
)
SELECT pairs.*, CASE WHEN abs(correlation) > 0.9 AND a.mean > b.mean THEN column_a
                     WHEN abs(correlation) > 0.9 AND a.mean <= b.mean THEN column_b END AS dropped
FROM pairs LEFT JOIN redundancy a ON a.name = column_a LEFT JOIN redundancy b ON b.name = column_b
WHERE column_a < column_b
