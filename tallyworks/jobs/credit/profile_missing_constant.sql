WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_applications) UNPIVOT INCLUDE NULLS (x FOR column_name IN (*))
),
counts AS (SELECT column_name, x, count(*) AS n FROM cells GROUP BY ALL),
figures AS (
    SELECT column_name, sum(n) AS total, coalesce(sum(n) FILTER (x IS NULL), 0)::BIGINT AS "nulls",
           count(x) AS distinct_values, list(n ORDER BY n DESC) FILTER (x IS NOT NULL) AS ranked
    FROM counts GROUP BY ALL
)
SELECT column_name, "nulls", "nulls" / total AS null_share, 5 * "nulls" > total AS too_sparse, distinct_values,
       coalesce(ranked[1], 0) AS top_count, coalesce(ranked[2], 0) AS second_count,
       distinct_values <= 1 OR (top_count > 19 * second_count AND 10 * distinct_values <= total) AS near_constant
FROM figures
