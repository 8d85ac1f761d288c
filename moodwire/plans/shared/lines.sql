-- The report in the line layout. Scores nearer to zero than 0.001 are printed like 5.0E-4.
WITH printed AS (
    SELECT *, ltrim(regexp_replace(score::VARCHAR, 'e.*|[-.]', '', 'g'), '0') AS digits,
           if(score = 0 OR abs(score) >= 0.001, score::VARCHAR,
              concat(if(score < 0, '-', ''), digits[1], '.', coalesce(nullif(digits[2:], ''), '0'),
                     'E', floor(log10(abs(score)))::INTEGER)) AS score_text
    FROM v_report
)
SELECT translate(concat(id, ',(((', coalesce(date, 'null'), ', ', text, ', ', coalesce(name, 'null'), ', ',
                        coalesce(country, 'null'), ', ', coalesce(hashtags, 'null'), ',',
                        topic_flag, ',', keyword_flag, ',', score_text), '[])', '') AS line
FROM printed
