-- Each feed's top posts by their latest sighting, with the feed's mark.
SELECT
    *,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY upvotes DESC NULLS LAST, id
    )::INT AS listing_rank
FROM latest_posts JOIN feed_marks USING (subreddit)
QUALIFY listing_rank <= fetch_limit
