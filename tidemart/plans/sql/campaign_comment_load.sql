WITH c AS (
    SELECT campaign_comment.comment_id AS id, try_strptime(campaign_comment.date, '%-m/%-d/%Y')::DATE AS day,
           campaign_comment.country AS country, campaign_comment.comment AS comment
    FROM market_feed WHERE campaign_comment.comment != '')
SELECT * FROM c WHERE day = (SELECT max(day) FROM c)
