SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_messages, count(*) FILTER (NOT valid) AS n_invalid,
       count(*) FILTER (valid AND date IS NULL) AS n_undated, count(*) FILTER (delay > 3600) AS n_late,
       count(*) FILTER (delay < 0) AS n_early, max(delay) AS max_delay_s
FROM (SELECT *, (epoch_us(received_at) - epoch_us(date)) / 1e6 AS delay FROM v_messages)
GROUP BY hour_start
