WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(date)), max(date), INTERVAL 1 HOUR)) AS hour_start FROM v_posts
)
SELECT hour_start, count(row_no) AS n_tweets, count(*) FILTER (keyword_hit) AS n_keyword,
       count(*) FILTER (topic_hit) AS n_topic, avg(score) AS mean_score
FROM hours LEFT JOIN v_scored ON date_trunc('hour', date) = hour_start
GROUP BY hour_start
