-- What one scheduled run adds to the table.
SELECT
    id, text, author, subreddit, upvotes, downvotes, num_comments, created_utc, url, source_url,
    listing_rank
FROM published_posts
WHERE text IS NOT NULL AND id NOT IN (SELECT id FROM posts)
