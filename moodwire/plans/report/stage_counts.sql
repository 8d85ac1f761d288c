SELECT count(*) AS n_total, count(keyword_flag) AS n_keyword_stage, count(topic_flag) AS n_topic_stage,
       count(DISTINCT id) FILTER (len(tokens) > 0) AS n_scored
FROM v_posts
