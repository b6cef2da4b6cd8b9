WITH logs AS (
    SELECT is_fraud, ln(1 + amount) AS x, min(x) OVER () AS low, (max(x) OVER () - low) / 30 AS width,
           quantile_cont(x, 0.75) OVER class - quantile_cont(x, 0.25) OVER class AS iqr,
           nullif(0.9 * least(stddev_samp(x) OVER class, iqr / 1.34) * pow(count(*) OVER class, -0.2), 0) AS h
    FROM card_transactions WHERE amount >= 0 WINDOW class AS (PARTITION BY is_fraud)
),
grid AS (SELECT *, unnest(range(1, 31))::INT AS bin FROM logs WHERE width > 0)
SELECT is_fraud, bin, low + (bin - 0.5) * width AS midpoint,
       count(*) FILTER (least(floor((x - low) / width) + 1, 30) = bin) AS payments,
       avg(exp(-0.5 * ((x - low - (bin - 0.5) * width) / h) ^ 2) / (h * sqrt(2 * pi()))) AS density
FROM grid GROUP BY is_fraud, bin, low, width
