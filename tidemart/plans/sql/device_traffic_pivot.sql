-- Distinct aways per country and day by device of their session.
WITH a AS (SELECT DISTINCT country_id, id, date_diff, id_session FROM session_away)
SELECT a.country_id, a.date_diff,
       count(*) FILTER (WHERE s.flags IS NOT NULL AND (s.flags & 16) = 0) AS desktop,
       count(*) FILTER (WHERE (s.flags & 16) <> 0) AS mobile,
       count(*) FILTER (WHERE s.flags IS NULL) AS unknown
FROM a LEFT JOIN web_session s ON s.country_id = a.country_id AND s.id = a.id_session
GROUP BY 1, 2
