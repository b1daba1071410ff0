SELECT * FROM stored_posts
UNION ALL
SELECT
    id, text, author, subreddit, try_cast(upvotes AS INT), 0, try_cast(num_comments AS INT),
    make_timestamp(epoch_us(created_utc)), url, source_url
FROM staged_posts
WHERE id IS NOT NULL AND text IS NOT NULL AND id NOT IN (SELECT id FROM posts)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY stage_id) = 1
