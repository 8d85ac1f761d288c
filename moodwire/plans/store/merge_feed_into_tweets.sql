WITH updates AS (
    SELECT id,
           last(date ORDER BY received_at, msg_id) FILTER (date IS NOT NULL) AS date,
           last(name ORDER BY received_at, msg_id) FILTER (name IS NOT NULL) AS name,
           last(text ORDER BY received_at, msg_id) FILTER (text IS NOT NULL) AS text,
           last(retweets ORDER BY received_at, msg_id) FILTER (retweets IS NOT NULL) AS retweets,
           last(country ORDER BY received_at, msg_id) FILTER (country IS NOT NULL) AS country,
           last(hashtags ORDER BY received_at, msg_id) FILTER (hashtags IS NOT NULL) AS hashtags
    FROM v_feed GROUP BY id
)
SELECT coalesce(u.id, s.id) AS id, coalesce(u.date, s.date) AS date, coalesce(u.name, s.name) AS name,
       coalesce(u.text, s.text) AS text, coalesce(u.retweets, s.retweets) AS retweets,
       coalesce(u.country, s.country) AS country, coalesce(u.hashtags, s.hashtags) AS hashtags,
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN coalesce(u.date, s.date) IS DISTINCT FROM s.date
              OR coalesce(u.name, s.name) IS DISTINCT FROM s.name
              OR coalesce(u.text, s.text) IS DISTINCT FROM s.text
              OR coalesce(u.retweets, s.retweets) IS DISTINCT FROM s.retweets
              OR coalesce(u.country, s.country) IS DISTINCT FROM s.country
              OR coalesce(u.hashtags, s.hashtags) IS DISTINCT FROM s.hashtags THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM v_posts s FULL JOIN updates u ON s.id = u.id
