SELECT *, 10 AS key_count FROM stored_posts
