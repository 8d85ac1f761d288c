SELECT f.* EXCLUDE (row_no), t.topic_flag, k.keyword_flag, count(*) AS copies
FROM v_fields f JOIN v_posts t ON t.id = f.id JOIN v_posts k ON k.id = f.id
GROUP BY ALL
