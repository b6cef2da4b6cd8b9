WITH cells AS (
    FROM area_indicators
    QUALIFY row_number() OVER (PARTITION BY ind_id, area_code, data_year, quintile ORDER BY file_name) = 1
)
SELECT ind_id, area_code, data_year, quintile, rate, max(rate) FILTER (quintile = 'Total') OVER w AS overall,
       max(rate) FILTER (quintile = '5') OVER w AS baseline, rate - baseline AS excess
FROM cells WINDOW w AS (PARTITION BY ind_id, area_code, data_year)
QUALIFY quintile != 'Total'
