WITH series AS (
    SELECT station_id, entry_date, avg(rides) AS rides FROM station_entries WHERE rides IS NOT NULL GROUP BY ALL
),
months AS (SELECT station_id, last_day(entry_date) AS month_end, sum(rides) AS trips FROM series GROUP BY ALL),
spine AS (
    SELECT station_id, unnest(generate_series(min(entry_date), max(entry_date), INTERVAL 1 DAY))::DATE AS entry_date
    FROM series GROUP BY station_id
),
calendar AS (SELECT DISTINCT station_id, last_day(entry_date) AS month_end FROM spine),
rolled AS (
    SELECT *, coalesce(sum(trips) OVER w, 0) AS rolling_sum, avg(trips) OVER w AS rolling_mean
    FROM calendar LEFT JOIN months USING (station_id, month_end)
    WINDOW w AS (PARTITION BY station_id ORDER BY month_end ROWS 11 PRECEDING)
    QUALIFY row_number() OVER w > 12
)
SELECT *, dense_rank() OVER (PARTITION BY month_end ORDER BY round(rolling_sum, 6) DESC) AS position FROM rolled
