WITH placed AS (
    SELECT row_no, coalesce(polarity, 0) AS polarity,
           lag(word) OVER (PARTITION BY row_no ORDER BY place) IN ('not', 'no', 'never') AS negated
    FROM (SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM v_posts)
    LEFT JOIN v_lexicon USING (word)
)
SELECT id, count(polarity)::INTEGER AS n_words, avg(polarity) AS folded_score,
       avg(if(negated, -polarity, polarity)) AS negated_score
FROM v_posts LEFT JOIN placed USING (row_no) GROUP BY row_no, id
