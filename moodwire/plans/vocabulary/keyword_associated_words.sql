WITH sides AS (
    SELECT keyword_hit, words,
           count(*) FILTER (keyword_hit) OVER () AS k, count(*) FILTER (NOT keyword_hit) OVER () AS m
    FROM v_posts
)
SELECT word, count(*) FILTER (keyword_hit) AS n_keyword, count(*) FILTER (NOT keyword_hit) AS n_other,
       ln(((n_keyword + 0.5) / (k - n_keyword + 0.5)) / ((n_other + 0.5) / (m - n_other + 0.5))) AS log_odds
FROM (SELECT keyword_hit, k, m, unnest(list_distinct(words)) AS word FROM sides)
GROUP BY word, k, m HAVING count(*) >= 5
