SELECT id, old_score, new_score, sign(old_score) <> sign(new_score) AS sign_changed
FROM (SELECT id, count(*) FILTER (polarity = 1) / count(*) AS old_score, sum(polarity) / count(*) AS new_score
      FROM v_tokens GROUP BY row_no, id)
WHERE old_score <> new_score
