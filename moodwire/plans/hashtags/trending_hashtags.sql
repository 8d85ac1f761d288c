WITH daily AS (
    SELECT tweet_day, tag, count(*) AS n FROM v_tags JOIN v_posts USING (row_no) WHERE date IS NOT NULL GROUP BY ALL
), grown AS (
    SELECT d.tweet_day, d.tag, d.n AS n_tweets, coalesce(sum(e.n), 0)::BIGINT AS n_before,
           (7 * n_tweets + 7) / (n_before + 7) AS growth
    FROM daily d LEFT JOIN daily e ON e.tag = d.tag AND d.tweet_day - e.tweet_day BETWEEN 1 AND 7
    WHERE d.n >= 3 GROUP BY d.tweet_day, d.tag, d.n
)
SELECT tweet_day,
       (row_number() OVER (PARTITION BY tweet_day ORDER BY growth DESC, n_tweets DESC, tag))::INTEGER AS place,
       tag, n_tweets, n_before, growth
FROM grown QUALIFY place <= 10
