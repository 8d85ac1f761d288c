WITH counted AS (SELECT *, count(*) OVER (PARTITION BY topic) AS n FROM v_topic_hits)
SELECT a.topic AS topic_a, b.topic AS topic_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM counted a JOIN counted b ON a.row_no = b.row_no AND a.topic < b.topic
GROUP BY a.topic, b.topic, a.n, b.n
