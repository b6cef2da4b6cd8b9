WITH days AS (
    SELECT DISTINCT symbol, trade_date, adjusted AS y, volume / 1e6 AS a, trade_date - DATE '2020-01-01' AS b
    FROM stock_history WHERE adjusted > 0 AND volume IS NOT NULL
),
moments AS (
    SELECT symbol, trade_date, avg(y) OVER w AS mean, a - avg(a) OVER w AS da, b - avg(b) OVER w AS db,
           var_pop(a) OVER w AS aa, var_pop(b) OVER w AS bb, covar_pop(a, b) OVER w AS ab,
           covar_pop(a, y) OVER w AS ay, covar_pop(b, y) OVER w AS yb,
           if(min(y) OVER w < max(y) OVER w, var_pop(y) OVER w, NULL) AS yy,
           if(min(a) OVER w < max(a) OVER w AND ab * ab < (1 - 1e-12) * aa * bb, aa * bb - ab * ab, NULL) AS det
    FROM days WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 89 PRECEDING)
    QUALIFY count(*) OVER w = 90
)
SELECT symbol, trade_date, (bb * ay - ab * yb) / det AS per_million_volume, (aa * yb - ab * ay) / det AS per_day,
       mean + per_million_volume * da + per_day * db AS fitted,
       (per_million_volume * ay + per_day * yb) / yy AS r_squared
FROM moments
