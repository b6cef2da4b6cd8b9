WITH split AS (SELECT *, [trim(part, ' ') FOR part IN string_split(raw_line, ',')] AS f FROM qc_log),
parsed AS (
    SELECT file_name, line_no, len(f)::INT AS fields, nullif(f[3], '') AS product_type,
           CASE WHEN f[6] SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d'
                THEN try_strptime(f[6], '%m/%d/%Y %H:%M:%S') END AS tested,
           CASE WHEN f[65] SIMILAR TO '-?\d+(\.\d+)?' THEN f[65]::DOUBLE END AS frequency,
           CASE WHEN f[66] SIMILAR TO '-?\d+(\.\d+)?' THEN f[66]::DOUBLE END AS reading
    FROM split
),
readings AS (
    SELECT *, tested::DATE AS test_day,
           quantile_cont(reading, [0.25, 0.75]) OVER (PARTITION BY product_type, tested::DATE) AS q
    FROM parsed WHERE product_type IS NOT NULL AND tested IS NOT NULL AND reading IS NOT NULL
),
kept AS (
    FROM readings WHERE reading > q[1] - 3 * (q[2] - q[1]) + 1e-9 AND reading < q[2] + 3 * (q[2] - q[1]) - 1e-9
),
charted AS (
    SELECT *, avg(reading) OVER w AS centre, stddev_samp(reading) OVER w AS sd,
           if(abs(reading - centre) > 1e-9, sign(reading - centre), 0) AS side
    FROM kept WINDOW w AS (PARTITION BY product_type, test_day)
)
SELECT file_name, line_no, product_type, test_day, reading, centre, centre - 3 * sd AS lcl, centre + 3 * sd AS ucl,
       coalesce(abs(reading - centre) > 3 * sd + 1e-9, false) AS breach, abs(sum(side) OVER seven) = 7 AS in_run
FROM charted
WINDOW seven AS (PARTITION BY product_type, test_day ORDER BY tested, file_name, line_no ROWS 6 PRECEDING)
