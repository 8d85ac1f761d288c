WITH spaced AS (
    SELECT *, date >= lag(date) OVER (PARTITION BY name ORDER BY date) + INTERVAL 30 MINUTE AS after_pause
    FROM v_feed WHERE on_time AND name IS NOT NULL
)
SELECT name, min(date) AS first_date, max(date) AS last_date, count(DISTINCT id) AS n_tweets,
       count(DISTINCT id) FILTER (keyword_hit) AS n_keyword
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY name ORDER BY date) AS spree FROM spaced)
GROUP BY name, spree
