-- Each post's last sighting of a day, ranked within its community.
SELECT
    *,
    row_number() OVER (
        PARTITION BY subreddit, run_date ORDER BY upvotes DESC NULLS LAST, id
    )::INT AS listing_rank
FROM (
    SELECT * FROM sighted_posts
    QUALIFY row_number() OVER (PARTITION BY id, run_date ORDER BY fetched_at DESC) = 1
)
