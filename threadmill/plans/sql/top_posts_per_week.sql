SELECT
    subreddit,
    date_trunc('week', created_utc)::DATE AS week_start,
    row_number() OVER (
        PARTITION BY subreddit, week_start ORDER BY upvotes DESC NULLS LAST, id
    )::INT AS week_rank,
    id, text, upvotes, source_url
FROM stored_posts
WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL
QUALIFY week_rank <= 10
