-- Daily click quality per country, advertiser project and day: bot, non-billable, duplicate (not the first
-- away of the session to the project that day) and foreign (IP country other than the country's most common
-- one) clicks with count, percent and USD cost, and the certified clicks that have none of these.
WITH r_day AS (SELECT id_currency, rate_date, max(value_to_usd) v FROM currency_rate WHERE rate_date IS NOT NULL GROUP BY 1, 2),
r_now AS (SELECT id_currency, max(value_to_usd) v FROM currency_rate WHERE rate_date IS NULL GROUP BY 1),
codes AS (SELECT country_id, upper(trim(ip_cc)) AS code, count(*) AS n FROM web_session
          WHERE ip_cc IS NOT NULL AND upper(trim(ip_cc)) <> '' GROUP BY 1, 2),
home AS (SELECT country_id, code AS home_code
         FROM (SELECT *, row_number() OVER (PARTITION BY country_id ORDER BY n DESC, code) AS rn FROM codes) WHERE rn = 1),
a AS (SELECT DISTINCT country_id, id, id_session, id_project, date_diff, date, flags, click_price, id_currency FROM session_away),
j AS (SELECT a.*, s.flags AS sflags, s.ip_cc,
             dense_rank() OVER (PARTITION BY a.country_id, a.id_session, a.id_project, a.date_diff ORDER BY a.date, a.id) AS rk
      FROM a LEFT JOIN web_session s ON s.country_id = a.country_id AND s.id = a.id_session),
f AS (SELECT j.country_id, j.id_project, j.date_diff,
             coalesce((j.sflags & 1) <> 0, false) AS bot,
             (coalesce(j.flags, 0) & 514) <> 0 AS non_billable,
             j.rk > 1 AS duplicate,
             coalesce(upper(trim(j.ip_cc)) <> h.home_code AND upper(trim(j.ip_cc)) <> '', false) AS is_foreign,
             coalesce((j.click_price * coalesce(rd.v, rn.v))::DOUBLE, 0) AS cost
      FROM j LEFT JOIN home h ON h.country_id = j.country_id
      LEFT JOIN r_day rd ON rd.id_currency = j.id_currency AND rd.rate_date = j.date::DATE
      LEFT JOIN r_now rn ON rn.id_currency = j.id_currency),
g AS (SELECT country_id, id_project, date_diff, count(*) AS total,
             count(*) FILTER (WHERE bot) AS bot_n, coalesce(sum(cost) FILTER (WHERE bot), 0) AS bot_c,
             count(*) FILTER (WHERE non_billable) AS nb_n, coalesce(sum(cost) FILTER (WHERE non_billable), 0) AS nb_c,
             count(*) FILTER (WHERE duplicate) AS dup_n, coalesce(sum(cost) FILTER (WHERE duplicate), 0) AS dup_c,
             count(*) FILTER (WHERE is_foreign) AS fo_n, coalesce(sum(cost) FILTER (WHERE is_foreign), 0) AS fo_c,
             count(*) FILTER (WHERE NOT (bot OR non_billable OR duplicate OR is_foreign)) AS cert_n,
             coalesce(sum(cost) FILTER (WHERE NOT (bot OR non_billable OR duplicate OR is_foreign)), 0) AS cert_c
      FROM f GROUP BY 1, 2, 3)
SELECT country_id, id_project, DATE '1900-01-01' + date_diff AS date, total,
       bot_n, round(100.0 * bot_n / total, 2), bot_c,
       nb_n, round(100.0 * nb_n / total, 2), nb_c,
       dup_n, round(100.0 * dup_n / total, 2), dup_c,
       fo_n, round(100.0 * fo_n / total, 2), fo_c,
       cert_n, cert_c
FROM g
