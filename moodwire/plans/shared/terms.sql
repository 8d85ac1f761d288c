-- The usable terms of each watch list.
SELECT DISTINCT topic, lower(term) AS term FROM topic_terms WHERE term <> ''
