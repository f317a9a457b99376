-- Click amounts per country, day and currency in local money, USD and EUR.
WITH r_day AS (SELECT id_currency, rate_date, max(value_to_usd) v FROM currency_rate WHERE rate_date IS NOT NULL GROUP BY 1, 2),
r_now AS (SELECT id_currency, max(value_to_usd) v FROM currency_rate WHERE rate_date IS NULL GROUP BY 1),
names AS (SELECT id_currency, coalesce(max(name) FILTER (WHERE rate_date IS NULL), max(name)) AS name FROM currency_rate GROUP BY 1),
eur AS (SELECT rate_date, arg_min(value_to_usd, id_currency) AS v FROM currency_rate
        WHERE name = 'EUR' AND rate_date IS NOT NULL GROUP BY 1),
c AS (SELECT c.*, DATE '1900-01-01' + c.date_diff AS day FROM session_click c WHERE click_price IS NOT NULL),
g AS (
  SELECT c.country_id, c.date_diff, c.id_currency, any_value(c.day) AS day, count(*) AS clicks,
         sum(c.click_price) AS amount_local, sum(c.click_price * coalesce(rd.v, rn.v)) AS usd
  FROM c LEFT JOIN r_day rd ON rd.id_currency = c.id_currency AND rd.rate_date = c.day
  LEFT JOIN r_now rn ON rn.id_currency = c.id_currency
  GROUP BY 1, 2, 3)
SELECT g.country_id, g.date_diff, g.id_currency, g.clicks, g.amount_local::DECIMAL(29, 4) AS amount_local,
       g.usd::DOUBLE AS amount_usd,
       CASE WHEN eur.v IS NOT NULL AND g.id_currency IS NOT NULL THEN
         CASE WHEN n.name = 'EUR' THEN g.amount_local::DOUBLE ELSE g.usd::DOUBLE / eur.v::DOUBLE END END AS amount_eur
FROM g LEFT JOIN names n ON n.id_currency = g.id_currency LEFT JOIN eur ON eur.rate_date = g.day
