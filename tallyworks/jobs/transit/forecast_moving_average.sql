WITH series AS (
    SELECT station_id, entry_date, avg(rides) AS rides FROM station_entries WHERE rides IS NOT NULL GROUP BY ALL
),
latest AS (FROM series QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY entry_date DESC) <= 92)
SELECT station_id, max(entry_date) + unnest(range(1, 85))::INT AS forecast_date, avg(rides) AS forecast
FROM latest GROUP BY station_id HAVING count(*) = 92
