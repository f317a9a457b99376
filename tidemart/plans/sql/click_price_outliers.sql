-- Quartiles, 1.5-IQR fences and outliers of local click prices per country.
WITH q AS (SELECT country_id, quantile_cont(click_price::DOUBLE, 0.25) AS q1, quantile_cont(click_price::DOUBLE, 0.75) AS q3,
                  count(*) AS "values"
           FROM session_click WHERE click_price IS NOT NULL GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT f.country_id, f.q1, f.q3, f.low, f.high, f."values",
       (SELECT count(*) FROM session_click c WHERE c.country_id = f.country_id AND c.click_price IS NOT NULL
          AND (c.click_price < f.low OR c.click_price > f.high)) AS outliers
FROM f
