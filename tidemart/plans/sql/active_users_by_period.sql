-- Distinct visitors and sessions per country by day, Monday week and month, robot sessions left out.
WITH s AS (SELECT country_id, cookie_label, DATE '1900-01-01' + date_diff AS d
           FROM web_session WHERE (coalesce(flags, 0) & 1) = 0),
p AS (SELECT country_id, cookie_label, 'day' AS grain, d AS period_start FROM s
      UNION ALL SELECT country_id, cookie_label, 'week', CAST(date_trunc('week', d) AS DATE) FROM s
      UNION ALL SELECT country_id, cookie_label, 'month', CAST(date_trunc('month', d) AS DATE) FROM s)
SELECT country_id, grain, period_start, count(DISTINCT cookie_label) AS users, count(*) AS sessions
FROM p GROUP BY 1, 2, 3
