SELECT id, date, name, text, retweets, country, hashtags,
       concat_ws(',', if(date IS NULL, 'date', NULL), if(name IS NULL, 'name', NULL), if(text IS NULL, 'text', NULL),
                 if(retweets IS NULL, 'retweets', NULL), if(hashtags IS NULL, 'hashtags', NULL)) AS missing,
       missing = '' AS accepted
FROM v_posts
