SELECT msg_id, id, strftime(date, '%a %b %d %H:%M:%S UTC %Y') AS date,
       regexp_replace(text, '\n\r|[,\n]', ' ', 'g') AS text, regexp_replace(name, '\n\r|[,\n]', ' ', 'g') AS name,
       country, hashtags, topic_flag, keyword_flag, score
FROM v_scored_feed
