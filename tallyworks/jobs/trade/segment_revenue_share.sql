SELECT n_name, c_mktsegment, sum(o_totalprice) AS total,
       total / nullif(sum(total) OVER (PARTITION BY n_name), 0) AS share, count(DISTINCT o_custkey) AS buyers
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
GROUP BY n_name, c_mktsegment
