WITH points AS (SELECT txn_id, is_fraud, [*COLUMNS('^v\d+$')] AS point FROM card_transactions),
distances AS (
    SELECT honest.txn_id, honest.is_fraud, list_avg(min(list_distance(honest.point, fraud.point), 3)) AS mean_distance
    FROM points honest, points fraud WHERE honest.is_fraud = 0 AND fraud.is_fraud = 1 GROUP BY ALL
)
FROM distances
QUALIFY row_number() OVER (ORDER BY round(mean_distance, 9), txn_id) <= (SELECT count(*) FROM points WHERE is_fraud = 1)
UNION ALL
SELECT txn_id, is_fraud, NULL FROM points WHERE is_fraud = 1
