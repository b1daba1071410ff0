SELECT
    id, text, author, subreddit, upvotes, downvotes, num_comments, created_utc, url, source_url,
    msg_timestamp AS updated_at
FROM valid_messages
WHERE copy = copies
