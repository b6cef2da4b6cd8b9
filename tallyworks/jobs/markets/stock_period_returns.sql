WITH prices AS (SELECT DISTINCT symbol, trade_date, adjusted FROM stock_history WHERE adjusted > 0),
daily AS (SELECT *, adjusted / lag(adjusted) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS r FROM prices),
periods AS (
    SELECT symbol, unnest(['month', 'quarter', 'year']) AS grain,
           unnest([strftime(trade_date, '%Y-%m'), year(trade_date) || '-Q' || quarter(trade_date),
                   strftime(trade_date, '%Y')]) AS period, r
    FROM daily WHERE r IS NOT NULL
)
SELECT symbol, grain, period, count(*) AS days, sum(r) AS pct_change,
       1 + sum(sum(r)) OVER (PARTITION BY symbol, grain ORDER BY period) AS growth
FROM periods GROUP BY symbol, grain, period
