SELECT
    subreddit,
    author,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY coalesce(sum(upvotes), 0) DESC, author
    )::INT AS author_rank,
    count(*) AS posts,
    coalesce(sum(upvotes), 0)::BIGINT AS total_upvotes,
    min(created_utc) AS first_post,
    max(created_utc) AS last_post
FROM stored_posts
WHERE subreddit IS NOT NULL AND author <> 'None'
GROUP BY subreddit, author
QUALIFY author_rank <= 20
