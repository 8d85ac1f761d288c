SELECT id, topic_flag,
       if(topic_hit OR regexp_matches(lower(concat(text, '|', hashtags)), 'leicester|fcb|real madrid'), 'SI', 'NO')
           AS folded_flag
FROM v_posts
