WITH headlines AS (
    SELECT id, arg_max(title, fetched_at) AS sighted_title
    FROM submissions
    WHERE title IS NOT NULL
    GROUP BY id
)
SELECT
    id, coalesce(title, sighted_title) AS text, author, subreddit, upvotes, downvotes,
    num_comments, created_utc, url, source_url
FROM parsed_messages LEFT JOIN headlines USING (id)
WHERE id IS NOT NULL
    AND id NOT IN (SELECT id FROM loaded_posts)
    AND coalesce(title, sighted_title) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
