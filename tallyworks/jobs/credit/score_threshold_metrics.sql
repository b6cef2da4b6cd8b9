WITH scored AS (
    SELECT defaulted = 1 AS bad, round(1 - ext_source_2, 6) AS score
    FROM loan_applications WHERE defaulted IN (0, 1) AND ext_source_2 IS NOT NULL
),
calls AS (SELECT bad, unnest(range(0, 101, 10))::INT AS cut_percent, score > cut_percent / 100 AS called FROM scored),
counts AS (
    SELECT cut_percent, count(*) FILTER (bad AND called) AS tp, count(*) FILTER (NOT bad AND called) AS fp,
           count(*) FILTER (NOT bad AND NOT called) AS tn, count(*) FILTER (bad AND NOT called) AS fn,
           avg(bad::INT) * avg(called::INT) + (1 - avg(bad::INT)) * (1 - avg(called::INT)) AS chance,
           nullif(corr(bad::INT, called::INT), 'NaN') AS phi
    FROM calls GROUP BY cut_percent
)
SELECT * EXCLUDE (chance, phi), (tp + tn) / (tp + fp + tn + fn) AS accuracy, tp / nullif(tp + fp, 0) AS "precision",
       tp / nullif(tp + fn, 0) AS recall, tn / nullif(tn + fp, 0) AS specificity,
       (recall + specificity) / 2 AS balanced_accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       (accuracy - chance) / nullif(1 - chance, 0) AS kappa, phi AS mcc,
       f1 IS NOT NULL AND row_number() OVER (ORDER BY f1 DESC NULLS LAST, cut_percent) = 1 AS best
FROM counts
