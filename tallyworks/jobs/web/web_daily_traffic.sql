WITH sessions AS (SELECT DISTINCT ON (full_visitor_id, visit_id, visit_date) * FROM web_sessions),
channels AS (SELECT *, unnest([coalesce(traffic_source.medium, '(missing)'), '(all)']) AS medium FROM sessions)
SELECT visit_date, medium, count(*) AS sessions, count(DISTINCT full_visitor_id) AS visitors,
       coalesce(sum(totals.transactions), 0)::BIGINT AS transactions,
       coalesce(sum(totals.transaction_revenue), 0) / 1e6 AS revenue
FROM channels GROUP BY ALL
