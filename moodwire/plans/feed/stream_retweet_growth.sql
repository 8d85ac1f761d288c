SELECT id, count(*) AS n_sightings, first(retweets ORDER BY received_at, msg_id) AS first_retweets,
       last(retweets ORDER BY received_at, msg_id) AS last_retweets,
       (last_retweets - first_retweets) / nullif((epoch_us(max(received_at)) - epoch_us(min(received_at))) / 3.6e9, 0)
           AS gain_per_hour
FROM v_feed WHERE retweets >= 0 GROUP BY id HAVING count(*) >= 2
