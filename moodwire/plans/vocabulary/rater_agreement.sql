WITH rated AS (SELECT row_number() OVER () AS rating_no, * FROM tweet_labels WHERE sentiment IN (-1, 0, 1))
SELECT own.rater, count(DISTINCT own.rating_no) AS n_ratings, count(other.rater) AS n_comparisons,
       avg((own.sentiment = other.sentiment)::INTEGER) AS agreement, avg(own.sentiment - other.sentiment) AS lean
FROM rated own LEFT JOIN rated other ON other.id = own.id AND other.rater <> own.rater
GROUP BY own.rater
