WITH r_day AS (SELECT id_currency, rate_date, max(value_to_usd) AS v FROM currency_rate WHERE rate_date IS NOT NULL GROUP BY ALL),
r_now AS (SELECT id_currency, max(value_to_usd) AS v FROM currency_rate WHERE rate_date IS NULL GROUP BY ALL),
s AS (SELECT * FROM web_session WHERE coalesce(flags, 0) & 1 = 0),
a AS (SELECT x.*, x.click_price * coalesce(d.v, n.v) AS usd, coalesce(x.flags & 514 = 0 AND usd > 0, false) AS billable
      FROM (SELECT DISTINCT ON (country_id, id) * FROM session_away) x
      LEFT JOIN r_day d ON d.id_currency = x.id_currency AND d.rate_date = x.date::DATE LEFT JOIN r_now n ON n.id_currency = x.id_currency),
c AS (SELECT DISTINCT country_id, id_away, away_conversion.date_diff AS date_diff FROM mail_feed WHERE away_conversion IS NOT NULL),
t AS (SELECT a.*, EXISTS (SELECT 1 FROM c WHERE c.country_id = a.country_id AND c.id_away = a.id AND c.date_diff = a.date_diff) AS converted FROM a),
f AS (SELECT country_id, id_project, min(date_diff) AS first_day FROM t WHERE converted GROUP BY ALL)
SELECT t.country_id, t.date_diff, t.id_project, count(*), count(*) FILTER (WHERE converted), count(*) FILTER (WHERE t.date_diff >= first_day) AS trackable,
       coalesce(sum(usd) FILTER (WHERE t.date_diff >= first_day AND billable), 0)::DOUBLE,
       count(*) FILTER (WHERE converted) / nullif(trackable, 0)
FROM t JOIN s ON s.country_id = t.country_id AND s.id = t.id_session
LEFT JOIN f ON f.country_id = t.country_id AND f.id_project = t.id_project
GROUP BY t.country_id, t.date_diff, t.id_project
