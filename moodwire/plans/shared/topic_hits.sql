-- One row per stored tweet and topic that it matches.
SELECT row_no, topic, list(term ORDER BY term) AS terms FROM v_term_hits GROUP BY ALL
