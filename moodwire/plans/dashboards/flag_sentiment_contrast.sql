SELECT topic_flag, keyword_flag, count(*) AS n_tweets, avg(score) AS mean_score,
       stddev_samp(score) / sqrt(count(*)) AS std_error,
       avg(score) - (SELECT avg(score) FROM v_scored WHERE NOT keyword_hit AND NOT topic_hit) AS gap
FROM v_scored WHERE score IS NOT NULL GROUP BY topic_flag, keyword_flag
