SELECT * REPLACE (make_timestamp(epoch_us(date)) AS date) FROM tweets
