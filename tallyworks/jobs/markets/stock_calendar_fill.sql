WITH prices AS (SELECT DISTINCT symbol, trade_date, adjusted FROM stock_history WHERE adjusted > 0),
spine AS (
    SELECT symbol, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM prices GROUP BY symbol
)
SELECT spine.*, a.trade_date = calendar_date AS observed, a.adjusted AS carried_down, b.adjusted AS carried_up,
       a.adjusted + (b.adjusted - a.adjusted) * (calendar_date - a.trade_date)
                    / greatest(b.trade_date - a.trade_date, 1) AS interpolated
FROM spine ASOF JOIN prices a ON a.symbol = spine.symbol AND calendar_date >= a.trade_date
           ASOF JOIN prices b ON b.symbol = spine.symbol AND calendar_date <= b.trade_date
