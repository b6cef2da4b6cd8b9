WITH points AS (
    SELECT file_name, line_no, fields, unnest(range(1, (len(fields) - 5) // 2 + 1))::INT AS point
    FROM (SELECT *, string_split(raw_line, ',') AS fields FROM qc_log)
), pairs AS (
    SELECT file_name, line_no, point, fields[1] AS serial,
           try_cast(regexp_extract(fields[5 + 2 * point], '^-?[0-9]{1,15}(\.[0-9]+)?$') AS DOUBLE) AS frequency,
           try_cast(regexp_extract(fields[6 + 2 * point], '^-?[0-9]{1,15}(\.[0-9]+)?$') AS DOUBLE) AS level
    FROM points
)
SELECT *, CASE WHEN point > 30 THEN 'extra' WHEN frequency + level IS NULL THEN 'bad' ELSE 'ok' END AS status
FROM pairs
