WITH trials AS (
    SELECT *, unnest([0, 3600, 21600, 86400, 259200]) AS lookback_seconds
    FROM daily_listings
    WHERE created_seconds IS NOT NULL
)
SELECT
    subreddit,
    lookback_seconds,
    count(*) FILTER (created_seconds > mark - lookback_seconds) AS messages,
    count(DISTINCT id) FILTER (created_seconds > mark - lookback_seconds) AS posts_published,
    count(DISTINCT id) - posts_published AS posts_lost
FROM trials
GROUP BY subreddit, lookback_seconds
