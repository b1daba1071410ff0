WITH delays AS (
    SELECT subreddit, (epoch_us(msg_timestamp) - epoch_us(created_utc)) / 1e6 AS seconds
    FROM valid_messages
    WHERE copy = 1 AND subreddit IS NOT NULL AND created_utc IS NOT NULL
)
SELECT
    subreddit,
    count(*) AS posts,
    list(seconds ORDER BY seconds)[(50 * count(*) + 99) // 100] AS p50_seconds,
    list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_seconds,
    max(seconds) AS max_seconds,
    count(*) FILTER (seconds > 86400) AS over_one_day
FROM delays
GROUP BY subreddit
