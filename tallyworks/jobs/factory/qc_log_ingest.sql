WITH split AS (SELECT *, [trim(part, ' ') FOR part IN string_split(raw_line, ',')] AS f FROM qc_log),
parsed AS (
    SELECT file_name, line_no, len(f)::INT AS fields, nullif(f[3], '') AS product_type,
           CASE WHEN f[6] SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d'
                THEN try_strptime(f[6], '%m/%d/%Y %H:%M:%S') END AS tested,
           CASE WHEN f[65] SIMILAR TO '-?\d+(\.\d+)?' THEN f[65]::DOUBLE END AS frequency,
           CASE WHEN f[66] SIMILAR TO '-?\d+(\.\d+)?' THEN f[66]::DOUBLE END AS reading
    FROM split
)
SELECT file_name, line_no, fields, product_type, strftime(tested, '%Y-%m-%d %H:%M:%S') AS tested_at, frequency, reading,
       CASE WHEN fields < 66 THEN 'short' WHEN product_type IS NULL THEN 'no_product'
            WHEN tested IS NULL THEN 'bad_time' WHEN reading IS NULL THEN 'bad_value' ELSE 'ok' END AS status
FROM parsed
