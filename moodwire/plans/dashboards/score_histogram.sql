SELECT *, n_tweets / sum(n_tweets) OVER (PARTITION BY keyword_flag) AS share,
       sum(n_tweets) OVER (PARTITION BY keyword_flag ORDER BY bin) / sum(n_tweets) OVER (PARTITION BY keyword_flag)
           AS cumulative_share
FROM (SELECT keyword_flag, (20 * (polarity_sum + n_tokens) // n_tokens - 20)::INTEGER AS bin, count(*) AS n_tweets
      FROM v_scored WHERE score IS NOT NULL GROUP BY ALL)
