SELECT handle, count(*) AS n_tweets, count(DISTINCT name) AS n_authors, count(*) FILTER (score < 0) AS n_negative,
       avg(score) AS mean_score
FROM v_mentions JOIN v_scored USING (row_no) GROUP BY handle
