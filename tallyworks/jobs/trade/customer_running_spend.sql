SELECT o_custkey, o_orderkey, o_totalprice, sum(o_totalprice) OVER w AS spend_sum,
       avg(o_totalprice) OVER w AS spend_mean
FROM orders WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey)
