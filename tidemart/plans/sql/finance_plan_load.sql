WITH p AS (
    SELECT plan_row AS r, try_cast(trim(plan_row.year) AS INT) AS y, try_cast(trim(plan_row.month) AS INT) AS m FROM market_feed WHERE plan_row IS NOT NULL)
SELECT r.row_id, r.country, make_date(y, m, 1), r.channel, try_cast(trim(r.sessions) AS DOUBLE), try_cast(trim(r.revenue) AS DOUBLE),
       try_cast(trim(r.cost) AS DOUBLE), try_cast(trim(r.budget) AS DOUBLE), DATE '2024-02-10'
FROM p WHERE m BETWEEN 1 AND 12 AND y * 12 + m >= 2024 * 12 + 2
