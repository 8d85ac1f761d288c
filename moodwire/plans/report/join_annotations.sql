SELECT id, text, topic_flag, keyword_flag, score, f.n * t.n * k.n AS copies
FROM (SELECT id, text, count(*) AS n FROM v_posts GROUP BY ALL) f
JOIN (SELECT id, topic_flag, count(*) AS n FROM v_posts GROUP BY ALL) t USING (id)
JOIN (SELECT id, keyword_flag, count(*) AS n FROM v_posts GROUP BY ALL) k USING (id)
JOIN (SELECT id, sum(polarity) / count(*) AS score FROM v_tokens GROUP BY id) USING (id)
