-- One row per stored tweet and distinct handle mentioned.
SELECT DISTINCT row_no, lower(handle) AS handle
FROM (SELECT row_no, unnest(regexp_extract_all(' ' || text, '\W@(\w+)', 1)) AS handle FROM v_posts)
