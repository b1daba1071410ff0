-- Each post as its latest sighting shows it.
SELECT * FROM sighted_posts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
