SELECT
    *,
    CASE
        WHEN id IN (SELECT id FROM posts) THEN 0
        WHEN id IN (SELECT id FROM valid_messages WHERE msg_timestamp < '2025-03-10') THEN 1
        ELSE 2
    END AS loaded_in_run
FROM loaded_posts
