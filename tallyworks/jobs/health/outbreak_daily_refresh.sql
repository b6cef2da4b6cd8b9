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
totals AS (
    SELECT country, report_day, sum(coalesce(COLUMNS('^(cases|deaths|recovered)$'), 0))::BIGINT
    FROM winners GROUP BY ALL
),
changes AS (
    SELECT *, greatest(cases - lag(cases, 1, 0) OVER w, 0) AS new_cases,
           greatest(deaths - lag(deaths, 1, 0) OVER w, 0) AS new_deaths,
           greatest(recovered - lag(recovered, 1, 0) OVER w, 0) AS new_recovered, cases - deaths - recovered AS active
    FROM totals WHERE cases > 0 WINDOW w AS (PARTITION BY country ORDER BY report_day)
)
SELECT *,
       if(count(*) OVER last7 = 7, round_even(avg(new_cases) OVER last7, 0), NULL)::BIGINT AS cases_avg7,
       if(count(*) OVER last30 = 30, round_even(avg(new_cases) OVER last30, 0), NULL)::BIGINT AS cases_avg30,
       if(count(*) OVER last7 = 7, round_even(avg(new_deaths) OVER last7, 0), NULL)::BIGINT AS deaths_avg7,
       if(count(*) OVER last30 = 30, round_even(avg(new_deaths) OVER last30, 0), NULL)::BIGINT AS deaths_avg30,
       report_day = min(report_day) OVER () OR (max(report_day) OVER () - report_day) % 7 = 0 AS weekly
FROM changes
WINDOW last7 AS (PARTITION BY country ORDER BY report_day ROWS 6 PRECEDING),
       last30 AS (PARTITION BY country ORDER BY report_day ROWS 29 PRECEDING)
