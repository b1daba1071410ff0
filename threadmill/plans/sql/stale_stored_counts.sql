WITH pairs AS (
    SELECT id, posts.subreddit, seen.upvotes::BIGINT - posts.upvotes AS drift
    FROM posts JOIN latest_posts AS seen USING (id)
)
SELECT
    subreddit,
    count(*) AS compared,
    count(*) FILTER (drift <> 0) AS stale,
    sum(drift)::BIGINT AS total_drift,
    first(id ORDER BY abs(drift) DESC, id) AS worst_id,
    first(drift ORDER BY abs(drift) DESC, id) AS worst_drift
FROM pairs
WHERE subreddit IS NOT NULL AND drift IS NOT NULL
GROUP BY subreddit
