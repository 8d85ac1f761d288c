WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(date)), max(date), INTERVAL 1 HOUR)) AS hour_start FROM v_posts
), counted AS (
    SELECT hour_start, count(*) FILTER (keyword_hit) AS n
    FROM hours LEFT JOIN v_posts ON date_trunc('hour', date) = hour_start GROUP BY hour_start
), checked AS (
    SELECT *, count(*) OVER earlier = 24 AND n >= 5 AND 24 * n > 3 * sum(n) OVER earlier AS hot
    FROM counted WINDOW earlier AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT min(hour_start) AS burst_start, max(hour_start) + INTERVAL 1 HOUR AS burst_end, sum(n)::BIGINT AS n_matches,
       first(hour_start ORDER BY n DESC, hour_start) AS peak_hour, max(n) AS peak_matches
FROM (SELECT *, count(*) FILTER (NOT hot) OVER (ORDER BY hour_start) AS run FROM checked)
WHERE hot GROUP BY run
