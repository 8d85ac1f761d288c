SELECT id, date, name, text, retweets, country, hashtags,
       (sum(copies) OVER (PARTITION BY id))::BIGINT AS n_rows, count(*) OVER (PARTITION BY id) AS n_versions
FROM (SELECT id, date, name, text, retweets, country, hashtags, count(*) AS copies FROM v_posts GROUP BY ALL)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY retweets DESC NULLS LAST, date DESC NULLS LAST, text DESC NULLS LAST,
             name DESC NULLS LAST, country DESC NULLS LAST, hashtags DESC NULLS LAST
) = 1
