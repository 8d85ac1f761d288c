-- One row per stored tweet and distinct tag.
SELECT row_no, unnest(tags) AS tag FROM v_posts
