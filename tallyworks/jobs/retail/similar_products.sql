WITH lines AS (FROM invoice_lines WHERE quantity > 0 AND NOT contains(invoice_no, 'C')),
items AS (
    SELECT invoice_no, stock_code, count(*) OVER product AS baskets,
           sum(quantity) - avg(sum(quantity)) OVER product AS deviation
    FROM lines GROUP BY invoice_no, stock_code WINDOW product AS (PARTITION BY stock_code)
),
nearest AS (
    SELECT a.stock_code, b.stock_code AS neighbour, count(*) AS shared,
           count(*) / sqrt(a.baskets * b.baskets) AS cosine,
           sum(a.deviation * b.deviation) / nullif(sqrt(sum(a.deviation ^ 2) * sum(b.deviation ^ 2)), 0) AS pearson
    FROM items a JOIN items b USING (invoice_no) WHERE a.stock_code != b.stock_code
    GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets
    QUALIFY rank() OVER (PARTITION BY a.stock_code ORDER BY count(*) * count(*) / b.baskets DESC) <= 5
)
FROM nearest
