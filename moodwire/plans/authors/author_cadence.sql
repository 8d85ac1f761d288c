WITH earliest AS (
    SELECT name, epoch_us(date) AS micros, text FROM v_posts
    WHERE name IS NOT NULL AND date IS NOT NULL AND text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, id ORDER BY date, text) = 1
), spaced AS (
    SELECT *, (micros - lag(micros) OVER (PARTITION BY name ORDER BY micros)) / 1e6 AS gap,
           count(*) OVER (PARTITION BY name ORDER BY micros
                          RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_hour
    FROM earliest
)
SELECT name, count(*) AS n_posts, 1 - count(DISTINCT text) / count(*) AS repeat_share,
       median(gap) AS median_gap_s, max(in_hour) AS max_per_hour
FROM spaced GROUP BY name HAVING count(*) >= 2
