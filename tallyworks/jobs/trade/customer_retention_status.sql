WITH dated AS (
    SELECT o_custkey AS c_custkey, max(o_orderdate::DATE) OVER () - o_orderdate::DATE AS age
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
)
SELECT CASE WHEN min(age) IS NULL THEN 'never' WHEN max(age) < 365 THEN 'new' WHEN min(age) >= 365 THEN 'lapsed'
            ELSE 'retained' END AS status, c_custkey
FROM customer FULL JOIN dated USING (c_custkey) GROUP BY c_custkey
