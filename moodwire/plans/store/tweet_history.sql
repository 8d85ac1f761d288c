WITH compared AS (
    SELECT *, lag(msg_id) OVER deliveries IS NULL AS is_first,
           concat_ws(',',
               if(date IS DISTINCT FROM lag(date) OVER deliveries, 'date', NULL),
               if(name IS DISTINCT FROM lag(name) OVER deliveries, 'name', NULL),
               if(text IS DISTINCT FROM lag(text) OVER deliveries, 'text', NULL),
               if(retweets IS DISTINCT FROM lag(retweets) OVER deliveries, 'retweets', NULL),
               if(country IS DISTINCT FROM lag(country) OVER deliveries, 'country', NULL),
               if(hashtags IS DISTINCT FROM lag(hashtags) OVER deliveries, 'hashtags', NULL)) AS differing
    FROM v_messages WHERE valid
    WINDOW deliveries AS (PARTITION BY id ORDER BY received_at, msg_id)
)
SELECT id, (row_number() OVER starts)::INTEGER AS version, date, name, text, retweets, country, hashtags,
       received_at AS valid_from, lead(received_at) OVER starts AS valid_to, if(is_first, '', differing) AS changed
FROM compared WHERE is_first OR differing <> ''
WINDOW starts AS (PARTITION BY id ORDER BY received_at, msg_id)
