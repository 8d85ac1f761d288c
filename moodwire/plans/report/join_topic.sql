SELECT f.* EXCLUDE (row_no), t.topic_flag, count(*) AS copies
FROM v_fields f JOIN v_posts t ON t.id = f.id
GROUP BY ALL
