WITH peak AS (
    SELECT date_trunc('hour', date) AS peak_hour FROM v_posts WHERE keyword_hit AND date IS NOT NULL
    GROUP BY peak_hour ORDER BY count(*) DESC, peak_hour LIMIT 1
)
SELECT country, peak_hour,
       count(*) FILTER (date < peak_hour) AS n_before, count(*) FILTER (date >= peak_hour) AS n_after,
       avg(score) FILTER (date < peak_hour) AS mean_before, avg(score) FILTER (date >= peak_hour) AS mean_after,
       mean_after - mean_before AS shift
FROM v_scored JOIN peak ON date >= peak_hour - INTERVAL 24 HOUR AND date < peak_hour + INTERVAL 24 HOUR
WHERE score IS NOT NULL GROUP BY country, peak_hour
