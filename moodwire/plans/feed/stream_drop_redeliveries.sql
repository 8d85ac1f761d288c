SELECT DISTINCT id, date, name, text, retweets, country, hashtags FROM v_feed
