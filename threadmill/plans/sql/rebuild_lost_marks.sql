SELECT
    subreddit,
    coalesce(max(epoch_us(created_utc)) / 1e6, 0) AS mark,
    coalesce(first(origin ORDER BY created_utc DESC NULLS LAST, origin DESC), 'none') AS taken_from
FROM (
    SELECT subreddit, created_utc, 'table' AS origin FROM stored_posts
    UNION ALL
    SELECT subreddit, created_utc, 'topic'
    FROM parsed_messages
    WHERE id IS NOT NULL AND created_utc <= msg_timestamp
    UNION ALL
    SELECT subreddit, NULL, NULL FROM feeds
)
WHERE subreddit IS NOT NULL AND (origin IS NULL OR epoch_us(created_utc) > 0)
GROUP BY subreddit
