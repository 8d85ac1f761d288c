-- One row per lower-cased entry. An entry in both lists is positive.
SELECT word, max(polarity) AS polarity
FROM (SELECT lower(word) AS word, 1 AS polarity FROM positive_words
      UNION ALL
      SELECT lower(word), -1 FROM negative_words)
GROUP BY word
