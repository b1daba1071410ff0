-- The table, with times as UTC wall-clock values.
SELECT * REPLACE (make_timestamp(epoch_us(created_utc)) AS created_utc) FROM posts
