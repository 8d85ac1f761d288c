-- One row per stored tweet, topic and term found.
SELECT row_no, topic, term
FROM (SELECT row_no, lower(text) AS text, lower(hashtags) AS hashtags FROM v_posts)
JOIN v_terms ON contains(text, term) OR contains(hashtags, term)
