WITH days AS (SELECT DISTINCT * FROM stock_history),
cells AS (
    SELECT symbol, trade_date, 'adjusted' AS column_name, adjusted AS x FROM days
    UNION ALL SELECT symbol, trade_date, 'volume', volume FROM days
),
logged AS (
    SELECT symbol, date_trunc('quarter', trade_date)::DATE AS quarter_start, column_name, ln(1 + x) AS y
    FROM cells WHERE x >= 0
),
placed AS (
    SELECT *, row_number() OVER (quarter ORDER BY y) AS place, count(*) OVER quarter AS size,
           quantile_cont(y, 0.05) OVER quarter AS low, quantile_cont(y, 0.95) OVER quarter AS high
    FROM logged WINDOW quarter AS (PARTITION BY symbol, quarter_start, column_name)
)
SELECT symbol, quarter_start, column_name, count(*) AS n,
       avg(y) FILTER (place > size // 20 AND place <= size - size // 20) AS trimmed_mean,
       stddev_samp(least(greatest(y, low), high)) AS winsorised_sd
FROM placed GROUP BY ALL
