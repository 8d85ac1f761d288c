SELECT f.* EXCLUDE (row_no), t.topic_flag, k.keyword_flag, s.score, count(*) AS copies
FROM v_fields f JOIN v_posts t ON t.id = f.id JOIN v_posts k ON k.id = f.id
JOIN (SELECT id, sum(polarity) / count(*) AS score FROM v_tokens GROUP BY id) s ON s.id = f.id
GROUP BY ALL
