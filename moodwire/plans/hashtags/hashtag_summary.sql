SELECT tag, count(*) AS n_tweets, count(DISTINCT name) AS n_authors, min(date) AS first_date, avg(score) AS mean_score
FROM v_tags JOIN v_scored USING (row_no) GROUP BY tag
