SELECT time_bucket(INTERVAL 15 MINUTE, date) - to_minutes(back) AS window_start, count(DISTINCT id) AS n_tweets,
       count(DISTINCT id) FILTER (keyword_hit) AS n_keyword, n_keyword / n_tweets AS share
FROM (SELECT id, date, keyword_hit, unnest([0, 15, 30, 45]) AS back FROM v_feed WHERE on_time)
GROUP BY window_start HAVING n_keyword >= 5 AND 3 * n_keyword >= n_tweets
