WITH hits AS (
    SELECT topic, term, row_no, len(terms) = 1 AS sole,
           '(^|[^\pL\p{Nd}])' || regexp_escape(term) || '($|[^\pL\p{Nd}])' AS pattern,
           regexp_matches(lower(text), pattern) OR regexp_matches(lower(hashtags), pattern) AS whole
    FROM v_term_hits JOIN v_topic_hits USING (row_no, topic) JOIN v_posts USING (row_no)
)
SELECT topic, term, count(row_no) AS n_hits, count(*) FILTER (whole) AS n_whole, count(*) FILTER (sole) AS n_sole
FROM v_terms LEFT JOIN hits USING (topic, term)
GROUP BY topic, term
