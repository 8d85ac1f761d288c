SELECT id, date, name, text, retweets, country, hashtags, msg_id FROM v_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, msg_id DESC) = 1
