SELECT
    id,
    title AS text,
    coalesce(author, 'None') AS author,
    subreddit,
    score AS upvotes,
    0 AS downvotes,
    num_comments,
    CASE
        WHEN created_utc >= -62135596800 AND created_utc < 253402300800
            THEN make_timestamp((created_utc::VARCHAR::DECIMAL(19, 6) * 1000000)::BIGINT)
    END AS created_utc,
    'https://www.forum.example' || permalink AS url,
    coalesce(
        regexp_extract_all(selftext, 'https?://[^\pZ\x09-\x0D\x1C-\x1F\x{85}]+')[1], url
    ) AS source_url
FROM dumped_submissions
WHERE title IS NOT NULL AND id NOT IN (SELECT id FROM posts)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1
