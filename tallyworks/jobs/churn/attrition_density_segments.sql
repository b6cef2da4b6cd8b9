WITH RECURSIVE points AS (
    SELECT *, coalesce(tenure / nullif(stddev_samp(tenure) OVER (), 0), 0) AS x,
           coalesce(monthly_charges / nullif(stddev_samp(monthly_charges) OVER (), 0), 0) AS y
    FROM subscribers
),
near AS MATERIALIZED (
    SELECT p.account_id AS a, q.account_id AS b
    FROM points p JOIN points q USING (contract, internet_service, senior_citizen)
    WHERE (p.x - q.x) ^ 2 + (p.y - q.y) ^ 2 <= 0.25
),
cores AS MATERIALIZED (SELECT a AS node FROM near GROUP BY a HAVING count(*) >= 5),
links AS MATERIALIZED (FROM near WHERE a IN (FROM cores) AND b IN (FROM cores)),
labels(node, label) USING KEY (node) AS (
    SELECT node, node FROM cores
    UNION ALL
    SELECT known.node, min(changed.label)
    FROM labels changed JOIN links ON links.a = changed.node JOIN recurring.labels known ON known.node = links.b
    WHERE changed.label < known.label GROUP BY known.node
),
segments AS (
    SELECT a AS account_id, coalesce(min(label), 'noise') AS segment FROM near LEFT JOIN labels ON node = b GROUP BY a
)
SELECT account_id, account_id IN (FROM cores) AS core, segment, count(*) OVER w AS members,
       avg(CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END) OVER w AS attrition_rate
FROM segments JOIN subscribers USING (account_id) WINDOW w AS (PARTITION BY segment)
