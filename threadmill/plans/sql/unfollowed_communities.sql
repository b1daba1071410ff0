SELECT
    seen.subreddit,
    count(DISTINCT id) AS posts,
    make_timestamp(epoch_us(max(fetched_at))) AS last_seen,
    min(feeds.subreddit) AS similar_feed
FROM submissions AS seen LEFT JOIN feeds ON lower(feeds.subreddit) = lower(seen.subreddit)
WHERE seen.subreddit NOT IN (SELECT subreddit FROM feeds)
GROUP BY seen.subreddit
