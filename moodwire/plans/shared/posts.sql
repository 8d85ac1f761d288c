-- The stored tweets, numbered, with everything that is derived from a single row.
SELECT *, date::DATE AS tweet_day, if(keyword_hit, 'SI', 'NO') AS keyword_flag, if(topic_hit, 'SI', 'NO') AS topic_flag
FROM (
    SELECT row_number() OVER () AS row_no,
           id, make_timestamp(epoch_us(date)) AS date, name, text, retweets, country, hashtags,
           regexp_matches(lower(concat(text, ' ', hashtags)), 'manchester') AS keyword_hit,
           regexp_matches(lower(concat(text, ' ', hashtags)),
               'soccer|football|cristiano|messi|champions|bench|goal|derby|penalty|league|bayern|juventus'
           ) AS topic_hit,
           if(text = '' OR rtrim(text, ' ') <> '', string_split(rtrim(text, ' '), ' '), []) AS tokens,
           list_filter(
               list_transform(regexp_split_to_array(lower(coalesce(text, '')), '[ \t\n\v\f\r]'),
                              lambda piece: regexp_replace(piece, '^\PL+|\PL+$', '', 'g')),
               lambda word: word <> '') AS words,
           list_distinct(regexp_extract_all(lower(coalesce(hashtags, '')), '[\pL\p{Nd}_]+')) AS tags
    FROM tweets
)
