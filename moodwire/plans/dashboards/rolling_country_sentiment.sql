SELECT DISTINCT ON (country, tweet_day) country, tweet_day,
       count(*) OVER one_day AS n_tweets, avg(score) OVER one_day AS mean_score,
       count(*) OVER one_week AS n_week, avg(score) OVER one_week AS week_score
FROM v_scored WHERE date IS NOT NULL AND score IS NOT NULL
WINDOW one_day AS (PARTITION BY country, tweet_day),
       one_week AS (PARTITION BY country ORDER BY tweet_day RANGE INTERVAL 6 DAY PRECEDING)
