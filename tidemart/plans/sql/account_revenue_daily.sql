-- Revenue per account and day: session account = highest id_account of its searches and aways;
-- billable aways have flags present with bits 2 and 512 clear and a positive USD price.
WITH s AS (SELECT country_id, id FROM web_session WHERE (coalesce(flags, 0) & 1) = 0),
a AS (SELECT DISTINCT * FROM session_away),
acc AS (
  SELECT country_id, id_session, max(id_account) AS id_account
  FROM (SELECT country_id, id_session, id_account FROM session_search
        UNION ALL SELECT country_id, id_session, id_account FROM a) t
  WHERE id_account IS NOT NULL GROUP BY 1, 2),
r_day AS (SELECT id_currency, rate_date, max(value_to_usd) v FROM currency_rate WHERE rate_date IS NOT NULL GROUP BY 1, 2),
r_now AS (SELECT id_currency, max(value_to_usd) v FROM currency_rate WHERE rate_date IS NULL GROUP BY 1),
priced AS (
  SELECT a.*, a.click_price * coalesce(rd.v, rn.v) AS usd
  FROM a LEFT JOIN r_day rd ON rd.id_currency = a.id_currency AND rd.rate_date = CAST(a.date AS DATE)
  LEFT JOIN r_now rn ON rn.id_currency = a.id_currency),
x AS (
  SELECT p.country_id, p.date_diff, acc.id_account, p.usd,
         (p.flags IS NOT NULL AND (p.flags & 514) = 0 AND coalesce(p.usd > 0, false)) AS billable,
         (c.id_search IS NOT NULL OR c.id_recommend IS NOT NULL) AS serp,
         (p.letter_type IS NOT NULL OR c.id_alertview IS NOT NULL) AS email
  FROM priced p
  JOIN acc ON acc.country_id = p.country_id AND acc.id_session = p.id_session
  JOIN s ON s.country_id = p.country_id AND s.id = p.id_session
  LEFT JOIN session_click c ON c.country_id = p.country_id AND c.id = p.id_click)
SELECT country_id, date_diff, id_account,
       coalesce(sum(usd) FILTER (WHERE billable), 0)::DOUBLE AS total_revenue_usd,
       coalesce(sum(usd) FILTER (WHERE billable AND serp), 0)::DOUBLE AS serp_revenue_usd,
       coalesce(sum(usd) FILTER (WHERE billable AND email), 0)::DOUBLE AS email_revenue_usd,
       count(*) FILTER (WHERE billable) AS paid_aways,
       count(*) FILTER (WHERE NOT billable) AS free_aways
FROM x GROUP BY 1, 2, 3
