SELECT
    id,
    subreddit,
    created_seconds AS created_utc,
    created_seconds <= mark AS in_overlap,
    text IS NOT NULL AND id NOT IN (SELECT id FROM posts) AS inserted,
    greatest(mark, max(created_seconds) OVER (PARTITION BY subreddit)) AS mark_after
FROM current_listing
WHERE created_seconds > mark - 86400
