WITH h AS (SELECT DISTINCT c.country_id, c.id_search, c.id_project
           FROM session_click c JOIN session_search q ON q.country_id = c.country_id AND q.id = c.id_search
           JOIN web_session s ON s.country_id = q.country_id AND s.id = q.id_session AND coalesce(s.flags, 0) & 1 = 0),
n AS (SELECT country_id, id_project, count(*) AS searches FROM h GROUP BY ALL)
SELECT a.country_id, a.id_project, b.id_project, count(*), n.searches, count(*) / n.searches
FROM h a JOIN h b ON b.country_id = a.country_id AND b.id_search = a.id_search AND b.id_project <> a.id_project
JOIN n ON n.country_id = a.country_id AND n.id_project = a.id_project
GROUP BY a.country_id, a.id_project, b.id_project, n.searches
