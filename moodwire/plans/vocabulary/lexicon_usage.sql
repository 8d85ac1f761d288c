SELECT word, polarity, coalesce(exact.n, 0) AS n_exact, coalesce(loose.n, 0) AS n_loose
FROM v_lexicon
LEFT JOIN (SELECT word, count(*) AS n FROM v_tokens GROUP BY word) exact USING (word)
LEFT JOIN (SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM v_posts) GROUP BY word) loose USING (word)
