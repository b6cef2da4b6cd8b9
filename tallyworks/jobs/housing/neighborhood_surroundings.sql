WITH points AS (
    SELECT *, round(lon * 1e5)::BIGINT AS x, round(lat * 1e5)::BIGINT AS y FROM homes WHERE lon + lat IS NOT NULL
),
centres AS (SELECT neighborhood, avg(x) AS x, avg(y) AS y FROM points WHERE neighborhood IS NOT NULL GROUP BY ALL)
SELECT c.neighborhood, count(*) AS homes, count(*) FILTER (p.neighborhood = c.neighborhood) AS same_name
FROM centres c JOIN points p ON abs(p.x - c.x) < 1000 AND abs(p.y - c.y) < 1000 GROUP BY ALL
