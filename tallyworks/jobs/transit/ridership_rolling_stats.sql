WITH series AS (
    SELECT station_id, entry_date, avg(rides) AS rides FROM station_entries WHERE rides IS NOT NULL GROUP BY ALL
),
beside AS (SELECT *, sum(rides) OVER (PARTITION BY entry_date) AS network FROM series)
SELECT station_id, entry_date, rides, if(count(*) OVER last28 = 28, avg(rides) OVER last28, NULL) AS mean_28,
       if(count(*) OVER last28 = 28, stddev_samp(rides) OVER last28, NULL) AS sd_28,
       mean_28 - 2 * sd_28 AS band_low, mean_28 + 2 * sd_28 AS band_high,
       if(count(*) OVER last30 = 30, nullif(corr(rides, network) OVER last30, 'NaN'), NULL) AS corr_30,
       nullif(corr(rides, network) OVER (PARTITION BY station_id), 'NaN') AS corr_all
FROM beside
WINDOW last28 AS (PARTITION BY station_id ORDER BY entry_date ROWS 27 PRECEDING),
       last30 AS (PARTITION BY station_id ORDER BY entry_date ROWS 29 PRECEDING)
