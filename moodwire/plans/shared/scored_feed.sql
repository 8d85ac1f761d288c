-- The valid messages that have tokens, with their score.
SELECT * FROM v_feed JOIN (
    SELECT msg_id, sum(coalesce(polarity, 0)) / count(*) AS score
    FROM (SELECT msg_id, unnest(tokens) AS word FROM v_feed) LEFT JOIN v_lexicon USING (word)
    GROUP BY msg_id
) USING (msg_id)
