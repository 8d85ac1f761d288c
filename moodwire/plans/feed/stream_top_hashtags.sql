SELECT tweet_day, (row_number() OVER (PARTITION BY tweet_day ORDER BY n_tweets DESC, tag))::INTEGER AS place,
       tag, n_tweets
FROM (SELECT tweet_day, tag, count(DISTINCT id) AS n_tweets
      FROM (SELECT tweet_day, id, unnest(tags) AS tag FROM v_feed WHERE date IS NOT NULL) GROUP BY ALL)
QUALIFY place <= 10
