SELECT *, n_both * (SELECT count(DISTINCT row_no) FROM v_tags) / (n_a * n_b) AS lift FROM v_tag_pairs
