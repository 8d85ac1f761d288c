SELECT id, count(*) AS n_tokens, sum(polarity) / count(*) AS score FROM v_tokens GROUP BY id
