-- Daily searches and sessions by city, abroad and remote intent.
WITH s AS (SELECT country_id, id FROM web_session WHERE (coalesce(flags, 0) & 1) = 0),
x AS (
  SELECT q.country_id, q.date_diff, q.id_session,
         CASE WHEN a.is_city = 1 THEN a.name ELSE 'other' END AS city,
         CASE WHEN a.order_value = -1 THEN 1 ELSE 0 END AS abroad,
         CASE WHEN a.name = 'Remote' OR contains(lower(q.q_kw), 'remote') OR contains(lower(q.q_kw), 'work from home')
                   OR contains(lower(q.q_kw), 'from home') OR contains(lower(q.q_kw), 'homeoffice') THEN 1 ELSE 0 END AS remote
  FROM session_search q JOIN s ON s.country_id = q.country_id AND s.id = q.id_session
  LEFT JOIN geo_area a ON a.id = q.q_id_region)
SELECT country_id, date_diff, city, abroad, remote, count(*) AS searches, count(DISTINCT id_session) AS sessions
FROM x GROUP BY 1, 2, 3, 4, 5
