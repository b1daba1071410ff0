SELECT
    subreddit,
    created_utc::DATE AS created_date,
    count(*) AS posts,
    count(DISTINCT nullif(author, 'None')) AS authors,
    coalesce(sum(upvotes), 0)::BIGINT AS total_upvotes,
    coalesce(sum(num_comments), 0)::BIGINT AS total_comments,
    sum(count(*)) OVER (
        PARTITION BY subreddit ORDER BY created_date RANGE INTERVAL 6 DAYS PRECEDING
    )::BIGINT AS posts_7d
FROM stored_posts
WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL
GROUP BY subreddit, created_date
