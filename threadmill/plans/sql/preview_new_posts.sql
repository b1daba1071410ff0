SELECT * FROM added_posts
