WITH dated AS (
    SELECT *, try_strptime(report_date, ['%Y-%m-%d', '%d/%m/%Y'])::DATE AS report_day FROM case_reports
    WHERE report_date SIMILAR TO '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}' AND report_day IS NOT NULL
),
located AS (
    SELECT * REPLACE (replace(replace(country, ' ', ''), '*', '') AS country) FROM dated WHERE lat IS NOT NULL
),
winners AS (
    FROM located JOIN nation ON country = n_name
    QUALIFY row_number() OVER (PARTITION BY country, province, report_day ORDER BY report_id DESC) = 1
),
levels AS (
    SELECT unnest(['country', 'continent', 'global']) AS level, unnest([country, r_name, 'all']) AS area, *
    FROM winners JOIN region ON n_regionkey = r_regionkey
),
totals AS (
    SELECT level, area, report_day, sum(coalesce(cases, 0))::BIGINT AS cases,
           sum(coalesce(deaths, 0))::BIGINT AS deaths, sum(coalesce(population, 0))::BIGINT AS population
    FROM levels GROUP BY ALL
)
SELECT *, round_even(cases * 1e7 / nullif(population, 0), 0) / 10 AS cases_per_million,
       round_even(deaths * 1e7 / nullif(population, 0), 0) / 10 AS deaths_per_million
FROM totals
