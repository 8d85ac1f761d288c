-- Every stored tweet with its score, which is null without tokens.
SELECT * FROM v_posts LEFT JOIN (
    SELECT row_no, count(*) AS n_tokens, sum(polarity) AS polarity_sum, sum(polarity) / count(*) AS score
    FROM v_tokens GROUP BY row_no
) USING (row_no)
