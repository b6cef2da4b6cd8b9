WITH series AS (
    SELECT station_id, entry_date, avg(rides) AS rides FROM station_entries WHERE rides IS NOT NULL GROUP BY ALL
),
grains AS (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM series)
SELECT station_id, grain, date_trunc(grain, entry_date)::DATE AS period_start, count(*) AS days, sum(rides) AS total,
       avg(rides) AS mean, stddev_samp(rides) AS sd, arg_min(rides, entry_date) AS opening, min(rides) AS lowest,
       quantile_cont(rides, 0.025) AS q025, quantile_cont(rides, 0.25) AS q25, median(rides) AS q50,
       quantile_cont(rides, 0.75) AS q75, quantile_cont(rides, 0.975) AS q975, max(rides) AS highest
FROM grains GROUP BY ALL
