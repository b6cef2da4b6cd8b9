WITH series AS (
    SELECT station_id, entry_date, avg(rides) AS rides FROM station_entries WHERE rides IS NOT NULL GROUP BY ALL
),
trended AS (
    SELECT *, isodow(entry_date) AS weekday, if(count(*) OVER w = 7, avg(rides) OVER w, NULL) AS trend
    FROM series
    WINDOW w AS (PARTITION BY station_id ORDER BY entry_date
                 RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 3 DAY FOLLOWING)
),
weekdays AS (
    SELECT station_id, weekday, avg(rides - trend) AS gap, avg(rides / nullif(trend, 0)) AS ratio
    FROM trended GROUP BY ALL
),
seasons AS (
    SELECT station_id, weekday, if(count(gap) OVER station = 7, gap - avg(gap) OVER station, NULL) AS season,
           if(count(ratio) OVER station = 7, ratio / nullif(avg(ratio) OVER station, 0), NULL) AS season_factor
    FROM weekdays WINDOW station AS (PARTITION BY station_id)
)
SELECT station_id, entry_date, rides, trend, season, rides - trend - season AS remainder, season_factor,
       rides / nullif(trend * season_factor, 0) AS remainder_factor
FROM trended JOIN seasons USING (station_id, weekday)
