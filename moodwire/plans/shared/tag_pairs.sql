-- The pairs of tags that share at least two tweets.
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM v_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
FROM counted a JOIN counted b ON a.row_no = b.row_no AND a.tag < b.tag
GROUP BY ALL HAVING count(*) >= 2
