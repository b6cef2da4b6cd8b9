WITH prices AS (SELECT DISTINCT symbol, trade_date, adjusted FROM stock_history WHERE adjusted > 0),
lagged AS (
    SELECT *, lag(adjusted) OVER w AS previous, avg(adjusted) OVER (w ROWS 90 PRECEDING) AS roll_avg
    FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, adjusted, previous, adjusted - previous AS change, change / previous AS pct_change,
       1 + sum(pct_change) OVER (PARTITION BY symbol ORDER BY trade_date) AS growth, roll_avg
FROM lagged WHERE previous IS NOT NULL
