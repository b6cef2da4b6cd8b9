WITH sessions AS (SELECT DISTINCT ON (full_visitor_id, visit_id, visit_date) * FROM web_sessions),
flat AS (SELECT *, unnest(hits) AS hit FROM sessions WHERE totals.transaction_revenue > 0)
SELECT hit.page.page_path, count(*) AS hits, count(DISTINCT (full_visitor_id, visit_id, visit_date)) AS sessions,
       median(hit.hit_number) AS median_hit_number, median(visit_number) AS median_visit_number
FROM flat WHERE hit.hit_type = 'PAGE' AND hit.page.page_path IS NOT NULL GROUP BY ALL
