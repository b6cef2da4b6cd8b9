WITH triples AS (SELECT DISTINCT stock_code, description, unit_price FROM invoice_lines WHERE description IS NOT NULL),
named AS (
    SELECT stock_code, description FROM triples GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
),
priced AS (SELECT stock_code, median(unit_price) AS median_price, count(*) AS variants FROM triples GROUP BY ALL)
SELECT * FROM named JOIN priced USING (stock_code)
WHERE median_price > 0 AND stock_code NOT IN ('DOT', 'M', 'POST', 'D', 'S', 'BANK CHARGES')
