SELECT
    subreddit,
    hot_rank,
    id,
    upvotes AS score,
    created_seconds AS created_utc,
    hot_score,
    hot_rank <= fetch_limit AS within_limit
FROM hot_ranks
