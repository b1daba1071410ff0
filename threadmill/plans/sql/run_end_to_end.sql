SELECT * FROM stored_posts
UNION ALL
SELECT * EXCLUDE (listing_rank) FROM added_posts
