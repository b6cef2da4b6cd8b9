WITH points AS (
    SELECT *, round(lon * 1e5)::BIGINT AS x, round(lat * 1e5)::BIGINT AS y FROM homes WHERE lon + lat IS NOT NULL
)
SELECT p.home_id, count(q.home_id) AS nearby, count(q.sale_price) AS priced,
       avg(q.sale_price / q.gr_liv_area) FILTER (q.gr_liv_area > 10) AS mean_price_per_sqft
FROM points p LEFT JOIN points q ON abs(p.x - q.x) < 1000 AND abs(p.y - q.y) < 1000 AND p.home_id != q.home_id
GROUP BY ALL
