WITH r_day AS (SELECT id_currency, rate_date, max(value_to_usd) AS v FROM currency_rate WHERE rate_date IS NOT NULL GROUP BY ALL),
r_now AS (SELECT id_currency, max(value_to_usd) AS v FROM currency_rate WHERE rate_date IS NULL GROUP BY ALL),
s AS (SELECT * FROM web_session WHERE coalesce(flags, 0) & 1 = 0),
a AS (SELECT x.*, x.click_price * coalesce(d.v, n.v) AS usd, coalesce(x.flags & 514 = 0 AND usd > 0, false) AS billable
      FROM (SELECT DISTINCT ON (country_id, id) * FROM session_away) x
      LEFT JOIN r_day d ON d.id_currency = x.id_currency AND d.rate_date = x.date::DATE LEFT JOIN r_now n ON n.id_currency = x.id_currency)
SELECT a.country_id, a.date_diff,
       CASE WHEN c.id_search IS NOT NULL THEN 'search' WHEN c.id_recommend IS NOT NULL THEN 'recommendation'
            WHEN c.id_alertview IS NOT NULL THEN 'alertview' WHEN a.letter_type IS NOT NULL THEN 'letter' ELSE 'other' END AS placement,
       s.id_traf_source, count(*), count(*) FILTER (WHERE billable), coalesce(sum(usd) FILTER (WHERE billable), 0)::DOUBLE
FROM a JOIN s ON s.country_id = a.country_id AND s.id = a.id_session
LEFT JOIN session_click c ON c.country_id = a.country_id AND c.id = a.id_click
GROUP BY a.country_id, a.date_diff, placement, s.id_traf_source
