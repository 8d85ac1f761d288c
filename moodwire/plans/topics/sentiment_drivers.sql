SELECT topic, polarity, (row_number() OVER (PARTITION BY topic, polarity ORDER BY n_hits DESC, word))::INTEGER AS place,
       word, n_hits, n_hits / sum(n_hits) OVER (PARTITION BY topic, polarity) AS share
FROM (SELECT topic, polarity, word, count(*) AS n_hits
      FROM v_topic_hits JOIN v_tokens USING (row_no) WHERE polarity <> 0 GROUP BY ALL)
QUALIFY place <= 10
