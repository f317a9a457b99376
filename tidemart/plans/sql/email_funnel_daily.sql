-- Daily job-alert funnel per country: alert views with a click, their clicks, the job pages and aways
-- that followed, and totals of letter types 8 and 1. Every measure is dated by its own event day.
WITH r_day AS (SELECT id_currency, rate_date, max(value_to_usd) v FROM currency_rate WHERE rate_date IS NOT NULL GROUP BY 1, 2),
r_now AS (SELECT id_currency, max(value_to_usd) v FROM currency_rate WHERE rate_date IS NULL GROUP BY 1),
c AS (SELECT DISTINCT country_id, date_diff, id, id_alertview FROM session_click WHERE id_alertview IS NOT NULL),
clicks AS (SELECT country_id, date_diff, count(DISTINCT id_alertview) AS alertview_cnt, count(DISTINCT id) AS click_cnt
           FROM c GROUP BY 1, 2),
a AS (SELECT DISTINCT country_id, id, date_diff, date, id_click, id_jdp, letter_type, click_price, id_currency FROM session_away),
priced AS (SELECT a.*, coalesce((a.click_price * coalesce(rd.v, rn.v))::DOUBLE, 0) AS usd
           FROM a LEFT JOIN r_day rd ON rd.id_currency = a.id_currency AND rd.rate_date = a.date::DATE
           LEFT JOIN r_now rn ON rn.id_currency = a.id_currency),
fa AS (SELECT * FROM priced p WHERE EXISTS (SELECT 1 FROM c WHERE c.country_id = p.country_id AND c.id = p.id_click)),
funnel AS (SELECT country_id, date_diff, count(DISTINCT id_jdp) AS jdp_cnt,
                  count(*) FILTER (WHERE id_jdp IS NOT NULL) AS jdp_away_cnt,
                  sum(usd) FILTER (WHERE id_jdp IS NOT NULL) AS jdp_away_revenue,
                  count(*) AS serp_away_cnt, sum(usd) AS serp_away_revenue
           FROM fa GROUP BY 1, 2),
letters AS (SELECT country_id, date_diff,
                   count(*) FILTER (WHERE letter_type = 8) AS lt8_away,
                   sum(usd) FILTER (WHERE letter_type = 8) AS lt8_revenue,
                   count(DISTINCT id_jdp) FILTER (WHERE letter_type = 8) AS lt8_jdp,
                   count(*) FILTER (WHERE letter_type = 8 AND id_jdp IS NOT NULL) AS lt8_jdp_away,
                   sum(usd) FILTER (WHERE letter_type = 8 AND id_jdp IS NOT NULL) AS lt8_jdp_away_revenue,
                   count(*) FILTER (WHERE letter_type = 1) AS lt1_away
            FROM priced WHERE letter_type IN (1, 8) GROUP BY 1, 2),
k AS (SELECT country_id, date_diff FROM clicks UNION SELECT country_id, date_diff FROM funnel
      UNION SELECT country_id, date_diff FROM letters)
SELECT k.country_id, k.date_diff,
       coalesce(c.alertview_cnt, 0), coalesce(c.click_cnt, 0),
       coalesce(f.jdp_cnt, 0), coalesce(f.jdp_away_cnt, 0), coalesce(f.jdp_away_revenue, 0),
       coalesce(f.serp_away_cnt, 0), coalesce(f.serp_away_revenue, 0),
       coalesce(l.lt8_away, 0), coalesce(l.lt8_revenue, 0), coalesce(l.lt8_jdp, 0), coalesce(l.lt8_jdp_away, 0),
       coalesce(l.lt8_jdp_away_revenue, 0), coalesce(l.lt1_away, 0)
FROM k LEFT JOIN clicks c USING (country_id, date_diff) LEFT JOIN funnel f USING (country_id, date_diff)
LEFT JOIN letters l USING (country_id, date_diff)
