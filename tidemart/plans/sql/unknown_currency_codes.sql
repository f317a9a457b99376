-- Currency ids used by click facts that the rate dictionary does not know.
WITH known AS (SELECT DISTINCT id_currency FROM currency_rate)
SELECT 'session_click' AS table_name, id_currency, count(*) AS rows FROM session_click
WHERE id_currency IS NOT NULL AND id_currency NOT IN (SELECT id_currency FROM known) GROUP BY 2
UNION ALL
SELECT 'session_away', id_currency, count(*) FROM session_away
WHERE id_currency IS NOT NULL AND id_currency NOT IN (SELECT id_currency FROM known) GROUP BY 2
