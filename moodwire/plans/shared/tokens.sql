-- One row per token of each stored tweet.
SELECT row_no, id, token_no::INTEGER AS token_no, word, coalesce(polarity, 0) AS polarity
FROM (SELECT row_no, id, generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS word FROM v_posts)
LEFT JOIN v_lexicon USING (word)
