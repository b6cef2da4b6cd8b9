WITH members AS (
    SELECT 'product' AS kind, stock_code AS member, count(*) AS lines FROM invoice_lines WHERE quantity > 0 GROUP BY ALL
    UNION ALL
    SELECT 'customer', customer_id::VARCHAR, count(*) FROM invoice_lines
    WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS position, lines / sum(lines) OVER whole AS share,
       sum(lines) OVER ranked / sum(lines) OVER whole AS cumulative_share, cumulative_share <= 0.5 AS popular
FROM members
WINDOW whole AS (PARTITION BY kind), ranked AS (PARTITION BY kind ORDER BY lines DESC, member)
