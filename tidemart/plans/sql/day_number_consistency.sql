-- Rows and rows whose day number disagrees with their timestamp, per table and country.
SELECT 'web_session' AS table_name, country_id, count(*) AS rows,
       count(*) FILTER (WHERE date_diff IS NULL OR start_date IS NULL OR date_diff <> date_diff('day', DATE '1900-01-01', CAST(start_date AS DATE))) AS bad_rows
FROM web_session GROUP BY 2
UNION ALL
SELECT 'session_search', country_id, count(*),
       count(*) FILTER (WHERE date_diff IS NULL OR date IS NULL OR date_diff <> date_diff('day', DATE '1900-01-01', CAST(date AS DATE)))
FROM session_search GROUP BY 2
UNION ALL
SELECT 'session_click', country_id, count(*),
       count(*) FILTER (WHERE date_diff IS NULL OR date IS NULL OR date_diff <> date_diff('day', DATE '1900-01-01', CAST(date AS DATE)))
FROM session_click GROUP BY 2
UNION ALL
SELECT 'session_away', country_id, count(*),
       count(*) FILTER (WHERE date_diff IS NULL OR date IS NULL OR date_diff <> date_diff('day', DATE '1900-01-01', CAST(date AS DATE)))
FROM session_away GROUP BY 2
