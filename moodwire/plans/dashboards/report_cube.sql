SELECT grouping(tweet_day, country, topic_flag, keyword_flag)::INTEGER AS rolled_up,
       tweet_day, country, topic_flag, keyword_flag, count(*) AS n_tweets, avg(score) AS mean_score
FROM v_scored WHERE score IS NOT NULL
GROUP BY CUBE (tweet_day, country, topic_flag, keyword_flag)
HAVING count(*) > 0
