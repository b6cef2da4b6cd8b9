SELECT year(o_orderdate)::INT AS order_year, c_mktsegment,
       coalesce(sum(o_totalprice) FILTER (o_orderpriority = '1-URGENT'), 0) AS urgent,
       coalesce(sum(o_totalprice) FILTER (o_orderpriority = '2-HIGH'), 0) AS high,
       coalesce(sum(o_totalprice) FILTER (o_orderpriority = '3-MEDIUM'), 0) AS medium,
       coalesce(sum(o_totalprice) FILTER (o_orderpriority = '4-NOT SPECIFIED'), 0) AS not_specified,
       coalesce(sum(o_totalprice) FILTER (o_orderpriority = '5-LOW'), 0) AS low,
       coalesce(sum(o_totalprice) FILTER (
           coalesce(o_orderpriority, '') NOT IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW')
       ), 0) AS other
FROM orders LEFT JOIN customer ON o_custkey = c_custkey GROUP BY ALL
