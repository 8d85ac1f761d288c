SELECT id, keyword_flag FROM v_posts
