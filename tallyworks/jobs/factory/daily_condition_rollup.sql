SELECT ts::DATE AS reading_day, count(*) AS readings, min(value) AS value_min, median(value) AS value_median,
       max(value) AS value_max, max(value) - min(value) AS value_range,
       count(*) FILTER (regexp_matches(event_type, 'click|view', 'i')) / count(*) AS share_browse,
       count(*) FILTER (regexp_matches(event_type, 'purchase|signup|click', 'i')) / count(*) AS share_action,
       count(*) FILTER (regexp_matches(event_type, 'error', 'i')) / count(*) AS share_error
FROM events WHERE ts IS NOT NULL GROUP BY ALL
