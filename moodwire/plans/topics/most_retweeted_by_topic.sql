SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY retweets DESC, id))::INTEGER AS place, id, retweets, text
FROM (SELECT * FROM v_topic_hits JOIN v_posts USING (row_no) WHERE retweets >= 0
      QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY retweets DESC, text DESC NULLS LAST) = 1)
QUALIFY place <= 20
