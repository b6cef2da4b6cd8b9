WITH baskets AS (
    SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE quantity > 0 AND NOT contains(invoice_no, 'C')
),
described AS (
    SELECT invoice_no, count(DISTINCT stock_code) AS size,
           min(invoice_date::DATE) = max(min(invoice_date::DATE)) OVER () AS is_new
    FROM invoice_lines WHERE quantity > 0 AND NOT contains(invoice_no, 'C') GROUP BY invoice_no
),
items AS (FROM baskets JOIN described USING (invoice_no)),
nearest AS (
    SELECT n.invoice_no, p.invoice_no AS past, count(*) / sqrt(n.size * p.size) AS similarity
    FROM items n JOIN items p USING (stock_code) WHERE n.is_new AND NOT p.is_new
    GROUP BY n.invoice_no, p.invoice_no, n.size, p.size
    QUALIFY rank() OVER (PARTITION BY n.invoice_no ORDER BY count(*) * count(*) / p.size DESC) <= 3
),
offers AS (
    SELECT nearest.invoice_no, stock_code, count(*) AS neighbours, sum(similarity) AS score
    FROM nearest JOIN baskets ON baskets.invoice_no = past GROUP BY ALL
)
FROM offers ANTI JOIN baskets USING (invoice_no, stock_code)
