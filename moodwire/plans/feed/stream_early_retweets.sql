SELECT o.id, count(DISTINCT r.id) AS n_retweets, min(r.date) AS first_retweet
FROM v_feed o JOIN v_feed r
  ON lower(o.name) = lower(regexp_extract(r.text, '^RT @(\w+): ', 1)) AND o.text = r.text[strpos(r.text, ':') + 2:]
WHERE o.on_time AND r.on_time AND regexp_matches(r.text, '^RT @\w+: ')
  AND r.date BETWEEN o.date AND o.date + INTERVAL 60 MINUTE
GROUP BY o.id
