WITH stats AS (
    SELECT country_id, click_stat.total_value::DOUBLE / click_stat.click_count AS price,
           click_stat.click_count - coalesce(click_stat.test_count, 0) - coalesce(click_stat.duplicated_count, 0) AS net
    FROM market_feed WHERE click_stat.click_price > 0
      AND id_project IN (SELECT id_project FROM market_feed WHERE project_info IS NOT NULL AND NOT project_info.hide_in_search))
SELECT country_id, round(price, 4)::DECIMAL(19, 4), sum(net)::BIGINT, sum(price * net)
FROM stats WHERE net > 0 GROUP BY 1, 2
