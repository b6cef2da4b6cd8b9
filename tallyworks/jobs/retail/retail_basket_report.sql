SELECT invoice_no, min(invoice_date)::DATE AS sale_date, count(*) AS lines, count(DISTINCT stock_code) AS products,
       avg(quantity) AS mean_quantity, avg(quantity * unit_price) AS mean_value,
       sum(quantity * unit_price) AS total_value
FROM invoice_lines
WHERE quantity > 0 AND NOT contains(invoice_no, 'C')
GROUP BY invoice_no
