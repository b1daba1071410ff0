SELECT
    id,
    source_url,
    row_number() OVER link - 1 AS repost_no,
    first_value(id) OVER link AS original_id,
    lag(id) OVER link AS previous_id,
    (epoch_us(created_utc) - lag(epoch_us(created_utc)) OVER link) // 1000000
        AS seconds_since_previous
FROM posts
WHERE created_utc IS NOT NULL AND source_url <> '' AND source_url IS DISTINCT FROM url
WINDOW link AS (PARTITION BY source_url ORDER BY created_utc, id)
QUALIFY repost_no > 0
