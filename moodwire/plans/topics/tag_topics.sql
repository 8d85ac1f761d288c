SELECT id, topic, terms FROM v_topic_hits JOIN v_posts USING (row_no)
