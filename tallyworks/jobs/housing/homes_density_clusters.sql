WITH RECURSIVE points AS (
    SELECT *, round(lon * 1e5)::BIGINT AS x, round(lat * 1e5)::BIGINT AS y FROM homes WHERE lon + lat IS NOT NULL
),
near AS MATERIALIZED (
    SELECT p.home_id AS a, q.home_id AS b FROM points p JOIN points q ON q.x BETWEEN p.x - 300 AND p.x + 300
    WHERE (p.x - q.x) ^ 2 + (p.y - q.y) ^ 2 <= 90000
),
cores AS MATERIALIZED (SELECT a AS node FROM near GROUP BY a HAVING count(*) >= 5),
links AS MATERIALIZED (FROM near WHERE a IN (FROM cores) AND b IN (FROM cores)),
labels(node, label) USING KEY (node) AS (
    SELECT node, node FROM cores
    UNION ALL
    SELECT known.node, min(changed.label)
    FROM labels changed JOIN links ON links.a = changed.node JOIN recurring.labels known ON known.node = links.b
    WHERE changed.label < known.label GROUP BY known.node
)
SELECT a AS home_id, count(*) AS close_homes, count(*) >= 5 AS core, coalesce(min(label), -1) AS cluster
FROM near LEFT JOIN labels ON node = b GROUP BY a
