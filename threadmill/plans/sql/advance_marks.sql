SELECT
    subreddit,
    feed.mark AS mark_before,
    count(id) AS listed,
    count(id) FILTER (created_seconds > feed.mark) AS published,
    coalesce(max(created_seconds) FILTER (created_seconds > feed.mark), feed.mark) AS mark_after
FROM feed_marks AS feed LEFT JOIN current_listing USING (subreddit)
GROUP BY subreddit, feed.mark
