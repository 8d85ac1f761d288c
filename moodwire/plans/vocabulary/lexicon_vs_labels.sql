WITH checked AS (
    SELECT *
    FROM (SELECT id, sign(sum(sentiment)) AS label FROM tweet_labels GROUP BY id)
    JOIN (SELECT id, sign(sum(polarity)) AS predicted FROM v_tokens GROUP BY id) USING (id)
), cells AS (
    SELECT label, predicted, count(id) AS n_ids
    FROM (SELECT label, unnest([-1, 0, 1]) AS predicted FROM (SELECT unnest([-1, 0, 1]) AS label))
    LEFT JOIN checked USING (label, predicted) GROUP BY ALL
)
SELECT *, n_ids / nullif(sum(n_ids) OVER (PARTITION BY label), 0) AS label_share,
       n_ids / nullif(sum(n_ids) OVER (PARTITION BY predicted), 0) AS predicted_share
FROM cells
