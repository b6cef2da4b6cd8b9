SELECT year(o_orderdate)::INT AS order_year, c_mktsegment, o_orderkey, o_totalprice,
       rank() OVER (PARTITION BY order_year, c_mktsegment ORDER BY o_totalprice DESC)::INT AS position
FROM orders LEFT JOIN customer ON o_custkey = c_custkey WHERE o_totalprice IS NOT NULL
QUALIFY position <= 3
