WITH training AS (FROM homes WHERE sale_price IS NOT NULL),
frontages AS (SELECT neighborhood, lot_frontage FROM training WHERE lot_frontage > 0),
sizes AS (
    SELECT home_id, sale_price IS NOT NULL AS known, name, x
    FROM homes UNPIVOT (x FOR name IN (lot_area, gr_liv_area, overall_cond))
),
spreads AS (SELECT name, avg(x) AS mean, nullif(stddev_samp(x), 0) AS sd FROM sizes WHERE known GROUP BY name),
shapes AS (
    SELECT name, avg(((x - mean) / sd) ^ 3) AS skew FROM sizes JOIN spreads USING (name) WHERE known GROUP BY name
),
tamed AS (SELECT *, if(abs(skew) > 0.8, ln(1 + greatest(x, 0)), x) AS t FROM sizes LEFT JOIN shapes USING (name)),
scaled AS (
    SELECT home_id, name, (t - avg(t) FILTER (known) OVER w) / nullif(stddev_samp(t) FILTER (known) OVER w, 0) AS z
    FROM tamed WINDOW w AS (PARTITION BY name)
),
described AS (
    SELECT *, ['Po', 'Fa', 'TA', 'Gd', 'Ex'] AS grades,
           [trim(word, ' ') FOR word IN string_split(coalesce(amenities, ''), ',')] AS words,
           coalesce(kitchen_qual, (SELECT t.kitchen_qual FROM training t WHERE t.kitchen_qual IS NOT NULL
                                   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS kitchen
    FROM homes JOIN (SELECT home_id, map(list(name), list(z)) AS z FROM scaled GROUP BY home_id) USING (home_id)
)
SELECT home_id,
       coalesce(if(lot_frontage > 0, lot_frontage, NULL),
                (SELECT median(f.lot_frontage) FROM frontages f WHERE f.neighborhood = described.neighborhood),
                (SELECT median(f.lot_frontage) FROM frontages f)) AS frontage,
       coalesce(list_position(grades, pool_qc), 0) AS pool_grade,
       coalesce(list_position(grades, kitchen), 0) AS kitchen_grade,
       'deck' IN words AS has_deck, 'fence' IN words AS has_fence, 'fireplace' IN words AS has_fireplace,
       z['lot_area'] AS z_lot_area, z['gr_liv_area'] AS z_gr_liv_area, z['overall_cond'] AS z_overall_cond
FROM described
