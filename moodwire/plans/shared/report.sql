-- One row per stored tweet that has tokens.
SELECT f.* EXCLUDE (row_no), topic_flag, keyword_flag, score
FROM v_fields f JOIN v_scored USING (row_no)
WHERE score IS NOT NULL
