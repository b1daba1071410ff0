SELECT run_date, id, subreddit, listing_rank, upvotes AS score, created_seconds AS created_utc
FROM daily_listings
