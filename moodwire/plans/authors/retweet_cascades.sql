WITH spread AS (
    SELECT lower(regexp_extract(text, '^RT @(\w+): ', 1)) AS handle, text[strpos(text, ':') + 2:] AS body,
           count(DISTINCT id) AS n_retweets, count(DISTINCT name) AS n_authors,
           min(date) AS first_date, max(date) AS last_date
    FROM v_posts WHERE regexp_matches(text, '^RT @\w+: ') GROUP BY ALL
)
SELECT * FROM spread
LEFT JOIN (SELECT lower(name) AS handle, text AS body, min(id) AS original_id FROM v_posts GROUP BY ALL)
USING (handle, body)
