SELECT tweet_day, side,
       (row_number() OVER (PARTITION BY tweet_day, side ORDER BY abs(score) DESC, id, text))::INTEGER AS place,
       id, text, score
FROM (SELECT tweet_day, if(score > 0, 'positive', 'negative') AS side, min(id) AS id, text, score
      FROM v_scored WHERE keyword_hit AND date IS NOT NULL AND score <> 0 GROUP BY ALL)
QUALIFY place <= 10
