SELECT keyword_flag, score_sign,
       (row_number() OVER (PARTITION BY keyword_flag, score_sign ORDER BY sha256(text)))::INTEGER AS place,
       id, text, score
FROM (SELECT keyword_flag, sign(score)::INTEGER AS score_sign, min(id) AS id, text, score
      FROM v_scored WHERE score IS NOT NULL GROUP BY ALL)
QUALIFY place <= 50
