SELECT country, count(*) AS n_messages,
       count(*) FILTER (keyword_hit) AS n_keyword, count(*) FILTER (topic_hit) AS n_topic
FROM v_feed GROUP BY country
