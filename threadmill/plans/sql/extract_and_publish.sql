SELECT
    id, text, author, subreddit, upvotes, downvotes, num_comments,
    created_seconds AS created_utc, url, source_url
FROM published_posts
