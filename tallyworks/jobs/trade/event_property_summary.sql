WITH parsed AS (
    SELECT event_type, TRY_CAST(regexp_extract(props, '"k": *(-?\d+) *[,}]', 1) AS BIGINT) AS k FROM events
)
SELECT event_type, count(k) AS k_count, avg(k) AS k_mean, min(k) AS k_min, max(k) AS k_max, count(*) AS events
FROM parsed GROUP BY ALL
