SELECT date_trunc('hour', date) AS hour_start, keyword_flag, count(*) AS n_messages, avg(score) AS mean_score
FROM v_scored_feed WHERE on_time GROUP BY ALL
