-- Cohorts by first-seen day with visitors returning within 1-3, 1-7 and 1-14 days.
WITH v AS (SELECT country_id, cookie_label, min(date_diff) AS first_day FROM web_session GROUP BY 1, 2),
g AS (SELECT v.country_id, v.cookie_label, v.first_day, min(s.date_diff - v.first_day) FILTER (WHERE s.date_diff > v.first_day) AS gap
      FROM v JOIN web_session s ON s.country_id = v.country_id AND s.cookie_label = v.cookie_label GROUP BY 1, 2, 3)
SELECT country_id, first_day, count(*) AS cohort,
       count(*) FILTER (WHERE gap <= 3) AS returned_3, count(*) FILTER (WHERE gap <= 7) AS returned_7,
       count(*) FILTER (WHERE gap <= 14) AS returned_14
FROM g GROUP BY 1, 2
