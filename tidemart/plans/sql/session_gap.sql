-- Previous and next session of the same visitor, and the day gap to the previous one.
SELECT country_id, id,
       lag(id) OVER w AS prev_id, lead(id) OVER w AS next_id,
       coalesce(date_diff - lag(date_diff) OVER w, 0)::INTEGER AS gap_days
FROM web_session
WINDOW w AS (PARTITION BY country_id, cookie_label ORDER BY start_date, id)
