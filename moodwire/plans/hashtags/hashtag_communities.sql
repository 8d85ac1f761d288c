WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS src, unnest([tag_b, tag_a]) AS dst
    FROM v_tag_pairs WHERE 10 * n_both >= n_a + n_b - n_both
), reached AS (
    SELECT DISTINCT tag, tag AS origin FROM v_tags
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = tag WHERE origin < dst
)
SELECT *, count(*) OVER (PARTITION BY community) AS n_tags
FROM (SELECT tag, min(origin) AS community FROM reached GROUP BY tag)
