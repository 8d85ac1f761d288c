WITH dated AS (
    SELECT *, if(retweets >= 0, retweets::BIGINT + 1, 1) AS weight
    FROM v_scored WHERE date IS NOT NULL AND score IS NOT NULL
), authors AS (
    SELECT tweet_day, avg(score) AS score FROM dated WHERE name IS NOT NULL GROUP BY tweet_day, name
)
SELECT *
FROM (SELECT tweet_day, count(*) AS n_tweets, avg(score) AS mean_score, sum(score * weight) / sum(weight) AS reach_score
      FROM dated GROUP BY tweet_day)
LEFT JOIN (SELECT tweet_day, avg(score) AS author_score FROM authors GROUP BY tweet_day) USING (tweet_day)
