WITH series AS (
    SELECT station_id, entry_date, avg(rides) AS rides FROM station_entries WHERE rides IS NOT NULL GROUP BY ALL
),
residuals AS (
    SELECT *, rides - median(rides) OVER w AS residual FROM series
    WINDOW w AS (PARTITION BY station_id, isodow(entry_date) ORDER BY entry_date
                 RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND INTERVAL 21 DAY FOLLOWING)
),
judged AS (
    SELECT *, quantile_cont(residual, [0.25, 0.75]) OVER (PARTITION BY station_id) AS q,
           if(residual BETWEEN q[1] - 3 * (q[2] - q[1]) AND q[2] + 3 * (q[2] - q[1]), 'kept', 'outlier') AS state
    FROM residuals
),
kept AS (SELECT station_id, entry_date, rides FROM judged WHERE state = 'kept'),
spine AS (
    SELECT station_id, unnest(generate_series(min(entry_date), max(entry_date), INTERVAL 1 DAY))::DATE AS d
    FROM series GROUP BY station_id
),
filled AS (
    SELECT spine.*, coalesce(state, 'gap') AS state,
           coalesce(a.rides + (b.rides - a.rides) * (d - a.entry_date) / nullif(b.entry_date - a.entry_date, 0),
                    a.rides, b.rides) AS cleaned
    FROM spine LEFT JOIN judged ON judged.station_id = spine.station_id AND judged.entry_date = d
    ASOF LEFT JOIN kept a ON a.station_id = spine.station_id AND d >= a.entry_date
    ASOF LEFT JOIN kept b ON b.station_id = spine.station_id AND d <= b.entry_date
),
nearby AS (
    SELECT here.*, there.d - here.d AS x, there.cleaned AS y, (1 - (abs(x) / 46) ^ 3) ^ 3 AS w
    FROM filled here JOIN filled there ON here.station_id = there.station_id AND abs(there.d - here.d) <= 45
)
SELECT station_id, d AS calendar_date, state, cleaned,
       if(count(*) = 1, cleaned, (sum(w * x * x) * sum(w * y) - sum(w * x) * sum(w * x * y))
                                 / (sum(w) * sum(w * x * x) - sum(w * x) ^ 2)) AS smooth
FROM nearby GROUP BY station_id, d, state, cleaned
