WITH lines AS (SELECT *, invoice_date::DATE AS day FROM invoice_lines WHERE quantity > 0 AND unit_price > 0),
invoices AS (
    SELECT customer_id, sum(quantity * unit_price) AS value, min(day) AS first_day, max(day) AS last_day
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id, invoice_no
)
SELECT customer_id, count(*) AS orders, min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value,
       sum(value) AS total_value, ((SELECT max(day) FROM lines) - min(first_day))::INT AS days_since_first,
       ((SELECT max(day) FROM lines) - max(last_day))::INT AS days_since_last
FROM invoices GROUP BY customer_id
