SELECT
    id,
    count(*) AS copies,
    count(DISTINCT (
        text, author, subreddit, upvotes, downvotes, num_comments, created_utc, url, source_url
    )) AS versions,
    first(upvotes ORDER BY copy) AS first_upvotes,
    last(upvotes ORDER BY copy) AS last_upvotes,
    min(msg_timestamp) AS first_sent,
    max(msg_timestamp) AS last_sent
FROM valid_messages
GROUP BY id
HAVING versions > 1
