SELECT country, count(*) AS n_tweets, avg(keyword_hit::INTEGER) AS keyword_share,
       count(*) FILTER (score > 0) AS n_positive, count(*) FILTER (score = 0) AS n_neutral,
       count(*) FILTER (score < 0) AS n_negative, avg(score) AS mean_score
FROM v_scored GROUP BY country
