WITH series AS (
    SELECT station_id, entry_date, avg(rides) AS rides FROM station_entries WHERE rides IS NOT NULL GROUP BY ALL
),
spine AS (
    SELECT station_id, unnest(generate_series(min(entry_date), max(entry_date), INTERVAL 1 DAY))::DATE AS entry_date
    FROM series GROUP BY station_id
),
filled AS (SELECT spine.*, rides FROM spine ASOF JOIN series USING (station_id, entry_date))
SELECT *, lag(rides, 1) OVER w AS lag_1, rides - lag_1 AS diff_1, lag(rides, 7) OVER w AS lag_7,
       rides - lag_7 AS diff_7, lag(rides, 364) OVER w AS lag_364, rides - lag_364 AS diff_364
FROM filled WINDOW w AS (PARTITION BY station_id ORDER BY entry_date)
