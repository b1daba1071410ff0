-- Each post as its first valid message has it.
SELECT id, text, author, subreddit, upvotes, downvotes, num_comments, created_utc, url, source_url
FROM valid_messages
WHERE copy = 1
