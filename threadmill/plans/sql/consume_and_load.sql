SELECT * FROM loaded_posts
