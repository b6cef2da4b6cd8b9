WITH scored AS (
    SELECT defaulted = 1 AS bad, round(1 - ext_source_2, 6) AS score
    FROM loan_applications WHERE defaulted IN (0, 1) AND ext_source_2 IS NOT NULL
),
points AS (
    SELECT row_number() OVER w AS position, score, sum(count(*) FILTER (bad)) OVER w::BIGINT AS tp,
           sum(count(*) FILTER (NOT bad)) OVER w::BIGINT AS fp
    FROM scored GROUP BY score WINDOW w AS (ORDER BY score DESC)
),
rates AS (
    SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr,
           tp / (tp + fp) AS "precision"
    FROM points
),
strips AS (
    SELECT (fpr - lag(fpr, 1, 0) OVER along) * (tpr + lag(tpr, 1, 0) OVER along) / 2 AS roc,
           (tpr - lag(tpr, 1, 0) OVER along) * ("precision" + lag("precision", 1, 1) OVER along) / 2 AS pr
    FROM rates WINDOW along AS (ORDER BY position)
)
SELECT *, (SELECT sum(roc) FROM strips) AS roc_area, (SELECT sum(pr) FROM strips) AS pr_area,
       (SELECT avg(-ln(greatest(if(bad, score, 1 - score), 1e-15))) FROM scored) AS log_loss
FROM rates
