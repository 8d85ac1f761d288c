WITH countries AS (
    SELECT name, first(country ORDER BY n DESC, country) AS main_country
    FROM (SELECT name, country, count(*) AS n FROM v_posts WHERE country <> '' GROUP BY ALL) GROUP BY name
)
SELECT name, count(*) AS n_tweets, count(DISTINCT id) AS n_ids, count(*) FILTER (keyword_hit) AS n_keyword,
       min(date) AS first_date, max(date) AS last_date, main_country, avg(score) AS mean_score
FROM v_scored LEFT JOIN countries USING (name)
WHERE name IS NOT NULL GROUP BY name, main_country
