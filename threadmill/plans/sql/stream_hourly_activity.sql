SELECT
    subreddit,
    date_trunc('hour', created_utc) AS hour_start,
    count(*) AS posts,
    coalesce(sum(upvotes), 0)::BIGINT AS total_upvotes,
    coalesce(sum(num_comments), 0)::BIGINT AS total_comments
FROM first_sent_posts
WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL
GROUP BY subreddit, hour_start
