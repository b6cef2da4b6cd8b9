WITH spine AS (
    SELECT station_id, unnest(generate_series(min(entry_date), max(entry_date), INTERVAL 1 DAY))::DATE AS d
    FROM station_entries GROUP BY station_id
)
SELECT station_id, d AS calendar_date,
       EXISTS (FROM station_entries e WHERE e.station_id = spine.station_id AND entry_date = d) AS has_entry,
       d IN (SELECT trade_date FROM stock_history) AS market_open, (d - DATE '1970-01-01')::INT AS epoch_day,
       year(d)::INT AS "year", if(month(d) <= 6, 1, 2) AS half, quarter(d)::INT AS "quarter", month(d)::INT AS "month",
       dayofyear(d)::INT AS day_of_year, isodow(d)::INT AS weekday, week(d)::INT AS iso_week,
       1 + (day_of_year - 1) // 7 AS block_week,
       CASE WHEN strftime(d, '%m-%d') = '01-01' THEN 'new_year'
            WHEN month(d) = 5 AND weekday = 1 AND month(d + 7) = 6 THEN 'memorial'
            WHEN strftime(d, '%m-%d') = '07-04' THEN 'independence'
            WHEN month(d) = 9 AND weekday = 1 AND month(d - 7) = 8 THEN 'labor'
            WHEN month(d) = 11 AND weekday = 4 AND (day(d) - 1) // 7 = 3 THEN 'thanksgiving'
            WHEN strftime(d, '%m-%d') = '12-25' THEN 'christmas' END AS holiday,
       (month(d - 1) = 11 AND weekday = 5 AND (day(d - 1) - 1) // 7 = 3)
           OR (strftime(d, '%m-%d') IN ('01-02', '07-03', '07-05', '12-31') AND weekday IN (1, 5))
           OR (strftime(d, '%m-%d') = '12-26' AND weekday <= 5) AS bridge
FROM spine
