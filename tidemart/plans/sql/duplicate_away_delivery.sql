-- Rows, distinct aways and extra copies per country and day.
SELECT country_id, date_diff, count(*) AS rows, count(DISTINCT id) AS aways,
       count(*) - count(DISTINCT id) AS extra_copies
FROM session_away GROUP BY 1, 2
