WITH numbers AS (
    SELECT sk_id_curr, COLUMNS('^(defaulted|cnt_|amt_|days_|own_|flag_|region_|ext_)')::DOUBLE FROM loan_applications
),
cells AS (FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (* EXCLUDE (sk_id_curr)))),
centred AS (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS d FROM cells)
SELECT column_name, count(x) AS n, count(*) - count(x) AS "nulls", count(DISTINCT x) AS distinct_values,
       avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS lowest, quantile_cont(x, 0.25) AS q1, median(x) AS q2,
       quantile_cont(x, 0.75) AS q3, max(x) AS highest, 1.4826 * mad(x) AS mad,
       avg(d ^ 3) / nullif(sd, 0) ^ 3 AS skewness, avg(d ^ 4) / nullif(sd, 0) ^ 4 - 3 AS kurtosis
FROM centred GROUP BY column_name
