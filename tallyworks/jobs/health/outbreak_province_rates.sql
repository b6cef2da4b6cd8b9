WITH dated AS (
    SELECT *, try_strptime(report_date, ['%Y-%m-%d', '%d/%m/%Y'])::DATE AS report_day FROM case_reports
    WHERE report_date SIMILAR TO '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}' AND report_day IS NOT NULL
),
winners AS (
    SELECT * REPLACE (coalesce(cases, 0) AS cases, coalesce(deaths, 0) AS deaths) FROM dated WHERE province IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, province, report_day ORDER BY report_id DESC) = 1
)
SELECT country, province, report_day, cases, deaths, greatest(cases - lag(cases, 1, 0) OVER w, 0) AS new_cases,
       greatest(deaths - lag(deaths, 1, 0) OVER w, 0) AS new_deaths,
       if(cases >= 100, count(*) FILTER (cases >= 100) OVER w - 1, 0)::INT AS since_case100,
       if(deaths >= 10, count(*) FILTER (deaths >= 10) OVER w - 1, 0)::INT AS since_death10,
       round_even(cases * 1e6 / population, 0) / 10 AS cases_per_100k,
       round_even(new_cases * 1e6 / population, 0) / 10 AS new_cases_per_100k,
       round_even(deaths * 1e6 / population, 0) / 10 AS deaths_per_100k, deaths / nullif(cases, 0) AS fatality
FROM winners WHERE population > 0 WINDOW w AS (PARTITION BY country, province ORDER BY report_day)
