SELECT text, count(*) AS n_tweets, score FROM v_scored WHERE score IS NOT NULL GROUP BY ALL
