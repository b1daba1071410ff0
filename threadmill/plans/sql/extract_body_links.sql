SELECT id, generate_subscripts(links, 1)::INT AS link_no, subreddit, unnest(links) AS link
FROM (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)
