SELECT count(*) AS n_total, count(*) FILTER (keyword_hit) AS n_keyword, count(*) FILTER (topic_hit) AS n_topic,
       count(*) FILTER (keyword_hit AND topic_hit) AS n_both,
       avg(keyword_hit::INTEGER) AS keyword_share, avg(topic_hit::INTEGER) AS topic_share
FROM v_posts
