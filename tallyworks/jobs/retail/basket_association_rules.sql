WITH baskets AS (
    SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE quantity > 0 AND NOT contains(invoice_no, 'C')
),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM baskets),
ones AS (SELECT stock_code AS a, count(*) AS n FROM baskets GROUP BY ALL HAVING 100 * count(*) >= (FROM total)),
held AS (SELECT invoice_no, a FROM baskets JOIN ones ON stock_code = a),
held_twos AS (SELECT invoice_no, x.a, y.a AS b FROM held x JOIN held y USING (invoice_no) WHERE x.a != y.a),
twos AS (SELECT a, b, count(*) AS n FROM held_twos GROUP BY ALL HAVING 100 * count(*) >= (FROM total)),
threes AS (
    SELECT p.a, p.b, z.a AS c, count(*) AS n
    FROM (FROM held_twos SEMI JOIN twos USING (a, b)) p JOIN held z USING (invoice_no)
    WHERE p.a < p.b AND z.a NOT IN (p.a, p.b) GROUP BY ALL HAVING 100 * count(*) >= (FROM total)
),
rules AS (
    SELECT a, a AS b, a AS antecedent, twos.b AS consequent, twos.n, twos.n / ones.n AS confidence
    FROM twos JOIN ones USING (a) WHERE 10 * twos.n >= ones.n
    UNION ALL
    SELECT a, b, a || '|' || b, c, threes.n, threes.n / twos.n
    FROM threes JOIN twos USING (a, b) WHERE 10 * threes.n >= twos.n
)
SELECT antecedent, consequent, rules.n AS baskets, rules.n / (FROM total) AS support, confidence,
       confidence / (ones.n / (FROM total)) AS lift
FROM rules JOIN ones ON ones.a = consequent
