WITH mappings AS (
    SELECT lower(trim(spelling, ' ')) AS folded, country FROM country_aliases
    UNION SELECT lower(trim(country, ' ')), country FROM country_aliases
), clear AS (
    SELECT folded, min(country) AS shown FROM mappings WHERE folded <> '' GROUP BY folded HAVING count(*) = 1
), folded_posts AS (
    SELECT country AS spelling, nullif(lower(trim(country, ' ')), '') AS folded, keyword_hit, score FROM v_scored
)
SELECT CASE WHEN folded IS NULL THEN 'missing' WHEN shown IS NULL THEN 'unresolved' ELSE 'mapped' END AS status,
       coalesce(shown, folded) AS country, count(*) AS n_tweets, count(DISTINCT spelling) AS n_spellings,
       count(*) FILTER (keyword_hit) AS n_keyword, avg(score) AS mean_score
FROM folded_posts LEFT JOIN clear USING (folded)
GROUP BY ALL
