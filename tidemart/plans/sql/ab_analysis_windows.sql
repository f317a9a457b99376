-- Every (start <= end) day pair of each experiment in full mode as of 2024-04-01.
WITH t AS (SELECT test_id, iteration, min(test_min_date) AS lo, least(max(test_max_date), DATE '2024-04-01') AS hi
           FROM ab_observation GROUP BY 1, 2),
d AS (SELECT test_id, iteration, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM t WHERE lo <= hi)
SELECT a.test_id, a.iteration, a.day AS window_start, b.day AS window_end
FROM d a JOIN d b ON a.test_id = b.test_id AND a.iteration = b.iteration AND a.day <= b.day
