-- The table after the topic is drained into it.
SELECT * FROM stored_posts
UNION ALL
SELECT * FROM first_sent_posts WHERE id NOT IN (SELECT id FROM posts)
