WITH parts AS (SELECT * REPLACE (coalesce(p_name, 'unnamed') AS p_name) FROM part)
SELECT p_partkey, string_split(p_name, ' ')[1] AS adjective, string_split(p_name, ' ')[2] AS noun,
       TRY_CAST(regexp_extract(p_brand, '[0-9]+') AS INT) AS brand_number,
       coalesce(nullif(trim(regexp_replace(lower(p_type), '[^\pL\p{Nd}]+', '_', 'g'), '_'), ''), 'missing')
           AS type_code,
       CASE WHEN p_size NOT IN (0, -1) THEN printf('%s, size %02d', p_name, p_size) END AS label,
       if(p_retailprice < 0, '-', '') || format('${:,.2f}', abs(p_retailprice)) AS price_text
FROM parts
