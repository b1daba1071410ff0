SELECT * FROM first_sent_posts
