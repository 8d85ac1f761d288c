-- The valid messages, with everything that is derived from a single one.
SELECT *, if(keyword_hit, 'SI', 'NO') AS keyword_flag, if(topic_hit, 'SI', 'NO') AS topic_flag
FROM (
    SELECT *, date::DATE AS tweet_day, coalesce(received_at <= date + INTERVAL 24 HOUR, false) AS on_time,
           regexp_matches(lower(concat(text, ' ', hashtags)), 'manchester') AS keyword_hit,
           regexp_matches(lower(concat(text, ' ', hashtags)),
               'soccer|football|cristiano|messi|champions|bench|goal|derby|penalty|league|bayern|juventus'
           ) AS topic_hit,
           if(text = '' OR rtrim(text, ' ') <> '', string_split(rtrim(text, ' '), ' '), []) AS tokens,
           list_distinct(regexp_extract_all(lower(coalesce(hashtags, '')), '[\pL\p{Nd}_]+')) AS tags
    FROM v_messages WHERE valid
)
