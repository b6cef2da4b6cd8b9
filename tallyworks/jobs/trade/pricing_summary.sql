WITH lines AS (
    SELECT *, l_extendedprice * (1 - coalesce(l_discount, 0)) AS net_value
    FROM lineitem WHERE l_quantity > 0 OR l_quantity IS NULL
)
SELECT l_returnflag, l_linestatus,
       count(l_quantity) AS l_quantity_count, sum(l_quantity) AS l_quantity_sum, avg(l_quantity) AS l_quantity_mean,
       min(l_quantity) AS l_quantity_min, max(l_quantity) AS l_quantity_max, stddev_samp(l_quantity) AS l_quantity_sd,
       l_quantity_sd / sqrt(l_quantity_count) AS l_quantity_se,
       count(net_value) AS net_value_count, sum(net_value) AS net_value_sum, avg(net_value) AS net_value_mean,
       min(net_value) AS net_value_min, max(net_value) AS net_value_max, stddev_samp(net_value) AS net_value_sd,
       net_value_sd / sqrt(net_value_count) AS net_value_se,
       count(*) FILTER (l_discount > 0) AS discounted
FROM lines GROUP BY l_returnflag, l_linestatus
