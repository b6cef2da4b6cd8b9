WITH ratings AS (
    SELECT invoice_no, stock_code, sum(quantity)::DOUBLE AS rating
    FROM invoice_lines WHERE quantity > 0 AND NOT contains(invoice_no, 'C') GROUP BY ALL
), scaled AS (
    SELECT *, rating - avg(rating) OVER product AS deviation, sqrt(sum(rating * rating) OVER product) AS norm
    FROM ratings WINDOW product AS (PARTITION BY stock_code)
), pairs AS (
    SELECT a.stock_code, b.stock_code AS neighbour, count(*) AS shared,
           sum(a.rating * b.rating) / any_value(a.norm * b.norm) AS cosine,
           sum(a.deviation * b.deviation) / nullif(sqrt(sum(a.deviation ** 2) * sum(b.deviation ** 2)), 0) AS pearson
    FROM scaled a JOIN scaled b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
    GROUP BY ALL
), measured AS (
    SELECT 'cosine' AS metric, stock_code, neighbour, shared, cosine AS similarity FROM pairs
    UNION ALL
    SELECT 'pearson', stock_code, neighbour, shared, pearson FROM pairs WHERE shared >= 3 AND pearson IS NOT NULL
)
SELECT *, (rank() OVER (PARTITION BY metric, stock_code ORDER BY round(similarity, 9) DESC))::INT AS position
FROM measured
QUALIFY position <= 5
