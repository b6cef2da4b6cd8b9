WITH steps AS (
    SELECT *, trade_date - lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS days
    FROM (SELECT DISTINCT symbol, trade_date FROM stock_history WHERE adjusted > 0)
)
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS points,
       coalesce(floor(median(days)), 1)::INT AS step
FROM steps GROUP BY symbol
