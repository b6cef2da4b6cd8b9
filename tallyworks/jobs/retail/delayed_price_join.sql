WITH lines AS (SELECT invoice_no, stock_code, invoice_date::DATE AS sale_date, unit_price FROM invoice_lines),
weeks AS (
    SELECT stock_code, date_trunc('week', sale_date)::DATE AS monday, avg(unit_price) AS price
    FROM lines WHERE unit_price > 0 GROUP BY ALL
)
SELECT lines.*, CASE WHEN sale_date - (monday + 14) <= 90 THEN monday END AS indicator_week,
       CASE WHEN sale_date - (monday + 14) <= 90 THEN price END AS indicator_price
FROM lines ASOF LEFT JOIN weeks ON lines.stock_code = weeks.stock_code AND sale_date >= monday + 14
