-- Final day totals after nightly restatement of the last seven days.
WITH a AS (SELECT DISTINCT * FROM session_away
           WHERE loaded_at < CAST(DATE '1900-01-01' + date_diff + 7 AS TIMESTAMP))
SELECT country_id, date_diff, count(*) AS aways, sum(click_price)::DECIMAL(29, 4) AS revenue_local
FROM a GROUP BY 1, 2
