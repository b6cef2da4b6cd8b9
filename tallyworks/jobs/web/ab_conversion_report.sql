WITH sessions AS (SELECT DISTINCT ON (full_visitor_id, visit_id, visit_date) * FROM web_sessions),
tested AS (
    SELECT unnest([visit_date, 'all']) AS visit_date, experiment.arm,
           coalesce(experiment.landing_page, '(missing)') AS landing_page, totals.transactions > 0 AS converted
    FROM sessions WHERE experiment.arm IS NOT NULL
)
SELECT visit_date, arm, landing_page,
       (arm = 'control' AND landing_page = 'old_page')
           OR (arm = 'treatment' AND landing_page = 'new_page') AS as_intended,
       count(*) AS sessions, count(*) FILTER (converted) AS conversions, conversions / count(*) AS rate
FROM tested GROUP BY visit_date, arm, landing_page
