SELECT f.id, s.date, f.text, f.name, f.country, f.hashtags, topic_flag, keyword_flag, score, tweet_day
FROM v_fields f JOIN v_scored s USING (row_no)
WHERE score IS NOT NULL
