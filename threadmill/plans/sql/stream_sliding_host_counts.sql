WITH windowed AS (
    SELECT
        id,
        time_bucket(INTERVAL 6 HOURS, msg_timestamp) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start,
        regexp_replace(translate(
            regexp_extract(source_url, '^https?://([^/?#:]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), '^www\.', '') AS host
    FROM valid_messages
)
SELECT window_start, host, count(DISTINCT id) AS posts, count(*) AS messages
FROM windowed
WHERE host <> ''
GROUP BY window_start, host
HAVING count(DISTINCT id) >= 3
