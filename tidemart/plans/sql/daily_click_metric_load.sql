WITH s AS (SELECT country_id, id FROM web_session WHERE (coalesce(flags,0) & 1) = 0),
r_day AS (SELECT id_currency, rate_date, max(value_to_usd) v FROM currency_rate WHERE rate_date IS NOT NULL GROUP BY 1,2),
r_now AS (SELECT id_currency, max(value_to_usd) v FROM currency_rate WHERE rate_date IS NULL GROUP BY 1),
a AS (SELECT DISTINCT * FROM session_away),
ev AS (
  SELECT c.country_id, c.date_diff, c.id_project, c.id_session, 1 AS is_click, 0 AS is_away, NULL::DECIMAL(38,13) AS usd FROM session_click c
  UNION ALL
  SELECT a.country_id, a.date_diff, a.id_project, a.id_session, 0, 1, a.click_price * coalesce(rd.v, rn.v)
  FROM a LEFT JOIN r_day rd ON rd.id_currency = a.id_currency AND rd.rate_date = CAST(a.date AS DATE)
  LEFT JOIN r_now rn ON rn.id_currency = a.id_currency)
SELECT ev.country_id, ev.date_diff, ev.id_project, count(DISTINCT ev.id_session) sessions, sum(is_click)::BIGINT clicks, sum(is_away)::BIGINT aways, coalesce(sum(usd),0)::DOUBLE revenue_usd
FROM ev JOIN s ON s.country_id = ev.country_id AND s.id = ev.id_session
GROUP BY 1,2,3
