SELECT count(*) AS n_total FROM tweets
