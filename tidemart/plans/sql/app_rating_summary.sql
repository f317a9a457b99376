WITH counted AS (SELECT unnest(store_rating) FROM payload_feed WHERE store_rating.score != 0),
frequent AS (
    SELECT record_date, score, count(*) AS n, sum(count(*)) OVER (PARTITION BY record_date) AS countries,
           row_number() OVER (PARTITION BY record_date ORDER BY count(*) DESC, score) AS place
    FROM counted WHERE platform_type = 1 GROUP BY record_date, score),
largest AS (
    SELECT c.*, f.countries - f.n AS others, row_number() OVER (PARTITION BY c.record_date ORDER BY c.rating_cnt DESC, c.country_code) AS first
    FROM counted c JOIN frequent f ON f.place = 1 AND f.record_date = c.record_date AND f.score = c.score
    WHERE c.platform_type = 1)
SELECT record_date, platform_type, score, rating_cnt, histogram, others FROM largest WHERE first = 1
UNION ALL
SELECT record_date, platform_type, round(sum(score::DECIMAL(12, 2) * rating_cnt) / sum(rating_cnt), 2), sum(rating_cnt),
       [sum(histogram[1]), sum(histogram[2]), sum(histogram[3]), sum(histogram[4]), sum(histogram[5])], count(*)
FROM counted WHERE platform_type = 2 GROUP BY record_date, platform_type
