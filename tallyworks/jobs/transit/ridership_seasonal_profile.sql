WITH series AS (
    SELECT station_id, entry_date, avg(rides) AS rides FROM station_entries WHERE rides IS NOT NULL GROUP BY ALL
),
slots AS (
    SELECT station_id, unnest(['weekday', 'week', 'month']) AS feature,
           unnest([isodow(entry_date), week(entry_date), month(entry_date)])::INT AS slot, rides
    FROM series
),
fenced AS (
    SELECT *, quantile_cont(rides, 0.25) OVER w AS q1, quantile_cont(rides, 0.75) OVER w AS q3,
           rides BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM slots WINDOW w AS (PARTITION BY station_id, feature, slot)
)
SELECT station_id, feature, slot, count(*) AS days, avg(rides) AS mean, q1, median(rides) AS q2, q3,
       min(rides) FILTER (inside) AS whisker_low, max(rides) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY ALL
