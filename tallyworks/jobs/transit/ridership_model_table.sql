WITH series AS (
    SELECT station_id, entry_date, avg(rides) AS rides FROM station_entries WHERE rides IS NOT NULL GROUP BY ALL
),
reliable AS (
    SELECT station_id, entry_date, rides / 1000 AS rides_k FROM series WINDOW w AS (PARTITION BY station_id)
    QUALIFY count(*) OVER w >= 4 AND quantile_cont(rides / 1000, 0.1) OVER w >= 0.25
),
lagged AS (
    SELECT today.*, list(past.rides_k ORDER BY past.entry_date DESC) AS lags
    FROM reliable today JOIN reliable past
      ON today.station_id = past.station_id AND today.entry_date - past.entry_date BETWEEN 14 AND 21
    GROUP BY ALL HAVING count(*) = 8
),
aged AS (SELECT *, max(entry_date) OVER () - entry_date AS age FROM lagged)
SELECT station_id, entry_date, rides_k, lags[1] AS lag_14, lags[2] AS lag_15, lags[3] AS lag_16, lags[4] AS lag_17,
       lags[5] AS lag_18, lags[6] AS lag_19, lags[7] AS lag_20, lags[8] AS lag_21, isodow(entry_date)::INT AS weekday,
       if(age < 14, 'test', 'train') AS role, if(53 - age // 14 BETWEEN 1 AND 52, 53 - age // 14, NULL)::INT AS fold
FROM aged
