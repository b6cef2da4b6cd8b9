WITH moves AS (
    SELECT o_orderdate::DATE AS "day", true AS placed FROM orders UNION ALL SELECT l_shipdate::DATE, false FROM lineitem
)
SELECT "day", count(*) FILTER (placed) AS ordered, count(*) FILTER (NOT placed) AS shipped
FROM moves WHERE "day" IS NOT NULL GROUP BY ALL
