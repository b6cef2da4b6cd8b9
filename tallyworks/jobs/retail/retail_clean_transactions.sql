WITH trimmed AS (SELECT * REPLACE (nullif(trim(description, ' '), '') AS description) FROM invoice_lines)
SELECT invoice_no, stock_code, description, quantity, unit_price, customer_id, country,
       invoice_date::DATE AS sale_date, strftime(invoice_date, '%H:%M:%S') AS sale_time,
       quantity * unit_price AS line_value,
       CASE WHEN contains(invoice_no, 'C') THEN 'cancelled'
            WHEN quantity <= 0 THEN 'quantity'
            WHEN regexp_matches(stock_code, 'BANK CHARGES|C2|DOT|gift_0001_|PADS|POST') THEN 'fee'
            WHEN description IN ('check', '?', '??', 'damaged', 'found', 'Found', 'adjustment', 'Manual', 'returned',
                                 'test') THEN 'note'
            WHEN description IS NULL THEN 'no_description'
            ELSE 'kept' END AS status
FROM trimmed
