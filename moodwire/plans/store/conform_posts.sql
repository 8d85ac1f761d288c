SELECT id, date, name, text, retweets, country, hashtags FROM v_posts
