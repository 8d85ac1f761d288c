WITH ids AS (
    SELECT id, min(tweet_day) AS tweet_day,
           id IN (SELECT id FROM v_posts) AS in_store, id IN (SELECT id FROM v_feed) AS in_feed
    FROM (SELECT id, tweet_day FROM v_posts UNION SELECT id, tweet_day FROM v_feed) GROUP BY id
)
SELECT tweet_day, count(*) FILTER (in_store) AS n_stored, count(*) FILTER (in_feed) AS n_delivered,
       count(*) FILTER (in_store AND in_feed) AS n_both, avg((NOT in_store)::INTEGER) FILTER (in_feed) AS missed_share
FROM ids GROUP BY tweet_day
