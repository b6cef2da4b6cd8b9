WITH scaled AS (
    SELECT home_id, lot_frontage, sale_price,
           [coalesce(lot_area / nullif(stddev_samp(lot_area) OVER (), 0), 0),
            coalesce(gr_liv_area / nullif(stddev_samp(gr_liv_area) OVER (), 0), 0),
            coalesce(overall_qual / nullif(stddev_samp(overall_qual) OVER (), 0), 0),
            coalesce(year_built / nullif(stddev_samp(year_built) OVER (), 0), 0)] AS point
    FROM homes
),
cells AS (FROM scaled UNPIVOT INCLUDE NULLS (value FOR target IN (lot_frontage, sale_price))),
neighbours AS (
    SELECT target, gap.home_id, donor.home_id AS donor_id, donor.value, list_distance(gap.point, donor.point) AS d,
           row_number() OVER (PARTITION BY target, gap.home_id ORDER BY round(d, 9), donor.home_id) AS place
    FROM (FROM cells WHERE coalesce(value, 0) <= 0) gap LEFT JOIN (FROM cells WHERE value > 0) donor USING (target)
    QUALIFY place <= 5
)
SELECT target, home_id, avg(value) AS estimate, arg_min(donor_id, place) AS nearest_id, arg_max(d, place) AS reach
FROM neighbours GROUP BY ALL
