SELECT
    id,
    subreddit,
    2::BIGINT AS copies,
    (text IS NOT NULL OR id IN (SELECT id FROM posts))::BIGINT AS stored_rows,
    id IN (SELECT id FROM added_posts) AS added,
    max(created_seconds) OVER (PARTITION BY subreddit) AS final_mark
FROM published_posts
