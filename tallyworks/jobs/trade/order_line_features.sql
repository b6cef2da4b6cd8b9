SELECT l_orderkey AS order_key, l_partkey AS part_key,
       CASE l_returnflag WHEN 'A' THEN 'accepted' WHEN 'N' THEN 'none' WHEN 'R' THEN 'returned' ELSE 'unknown' END
           AS return_status,
       l_extendedprice * (1 - coalesce(l_discount, 0)) AS net_value,
       CASE WHEN net_value > 0 THEN log10(net_value) END AS log_value,
       printf('%.0e', l_quantity)::DOUBLE AS rough_quantity,
       CASE WHEN l_discount > 0 AND l_discount < 1 THEN ln(l_discount / (1 - l_discount)) END AS discount_log_odds,
       last_day(l_shipdate) AS ship_month_end, (l_shipdate + INTERVAL 2 MONTH)::DATE AS payment_due,
       (l_shipdate::DATE - o_orderdate::DATE)::INT AS wait_days, wait_days / 365.25 AS wait_years,
       CASE WHEN wait_days < 0 THEN 'before_order' WHEN wait_days < 30 THEN 'month' WHEN wait_days < 90 THEN 'quarter'
            WHEN wait_days >= 90 THEN 'longer' END AS wait_class
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
