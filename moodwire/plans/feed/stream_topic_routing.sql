SELECT DISTINCT topic, msg_id, id, date, text, hashtags
FROM v_feed JOIN v_terms ON contains(lower(text), term) OR contains(lower(hashtags), term)
