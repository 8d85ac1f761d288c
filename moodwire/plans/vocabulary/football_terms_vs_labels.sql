WITH tried AS (
    SELECT id, label, text, hashtags,
           unnest(['soccer', 'football', 'cristiano', 'messi', 'champions', 'bench', 'championship', 'goal',
                   'goalkeeper', 'derby', 'penalty', 'league', 'leicester', 'bayern', 'juventus', 'fcb', 'real madrid']
           ) AS term
    FROM tweets JOIN (SELECT id, avg(football::INTEGER) > 0.5 AS label FROM tweet_labels GROUP BY id) USING (id)
    WHERE label IS NOT NULL
)
SELECT term, count(DISTINCT id) FILTER (hit) AS n_matched, count(DISTINCT id) FILTER (hit AND label) AS n_football,
       n_football / nullif(n_matched, 0) AS precision,
       n_football / nullif(count(DISTINCT id) FILTER (label), 0) AS recall
FROM (SELECT *, contains(lower(text), term) OR contains(lower(hashtags), term) AS hit FROM tried)
GROUP BY term
