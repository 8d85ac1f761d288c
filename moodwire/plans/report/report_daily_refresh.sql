SELECT tweet_day, count(*) AS n_tweets, count(*) FILTER (keyword_hit) AS n_keyword, avg(score) AS mean_score
FROM (SELECT * FROM v_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, msg_id DESC) = 1)
LEFT JOIN (SELECT msg_id, score FROM v_scored_feed) USING (msg_id)
GROUP BY tweet_day
