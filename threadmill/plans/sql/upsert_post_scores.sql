SELECT
    stored.* REPLACE (
        coalesce(seen.upvotes, stored.upvotes) AS upvotes,
        coalesce(seen.num_comments, stored.num_comments) AS num_comments
    ),
    CASE
        WHEN coalesce(seen.upvotes, stored.upvotes) IS DISTINCT FROM stored.upvotes
            OR coalesce(seen.num_comments, stored.num_comments) IS DISTINCT FROM stored.num_comments
            THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM stored_posts AS stored LEFT JOIN latest_posts AS seen USING (id)
UNION ALL
SELECT * EXCLUDE (fetched_at, run_date, created_seconds), 'inserted'
FROM latest_posts
WHERE text IS NOT NULL AND id NOT IN (SELECT id FROM posts)
