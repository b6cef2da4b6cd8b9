WITH cells AS (
    FROM area_indicators WHERE quintile = 'Total'
    QUALIFY row_number() OVER (PARTITION BY ind_id, area_code, data_year, quintile ORDER BY file_name) = 1
),
compared AS (
    SELECT *, arg_min_null(rate, area_code) FILTER (area_type = 'Nation')
                  OVER (PARTITION BY ind_id, data_year) AS "national",
           first_value(rate) OVER (PARTITION BY ind_id, area_code ORDER BY data_year) AS baseline
    FROM cells
)
SELECT ind_id, area_code, data_year, rate, "national", baseline,
       CASE WHEN coalesce(interpret, '') NOT IN ('H', 'L') OR "national" + lowci + upci IS NULL THEN 'unknown'
            WHEN "national" BETWEEN lowci AND upci THEN 'same'
            WHEN (interpret = 'H' AND lowci > "national") OR (interpret = 'L' AND upci < "national") THEN 'better'
            ELSE 'worse' END AS vs_national,
       CASE WHEN coalesce(interpret, '') NOT IN ('H', 'L') OR baseline + lowci + upci IS NULL THEN 'unknown'
            WHEN baseline BETWEEN lowci AND upci THEN 'same'
            WHEN (interpret = 'H' AND lowci > baseline) OR (interpret = 'L' AND upci < baseline) THEN 'better'
            ELSE 'worse' END AS vs_baseline,
       if(interpret = 'L', -1, 1) * (rate / nullif("national", 0) - 1) AS gap
FROM compared
