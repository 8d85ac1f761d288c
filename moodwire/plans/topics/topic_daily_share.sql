WITH grid AS (
    SELECT unnest((SELECT list(DISTINCT topic) FROM topic_terms)) AS topic, tweet_day, n_day
    FROM (SELECT tweet_day, count(*) AS n_day FROM v_posts WHERE date IS NOT NULL GROUP BY tweet_day)
)
SELECT topic, tweet_day, count(row_no) AS n_tweets, count(row_no) / n_day AS share, avg(score) AS mean_score
FROM grid LEFT JOIN (SELECT * FROM v_topic_hits JOIN v_scored USING (row_no)) USING (topic, tweet_day)
GROUP BY topic, tweet_day, n_day
