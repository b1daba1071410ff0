-- Every sighting as a post. created_seconds keeps the time as it was listed.
SELECT
    id,
    title AS text,
    coalesce(author, 'None') AS author,
    subreddit,
    score AS upvotes,
    0 AS downvotes,
    num_comments,
    make_timestamp((created_utc::VARCHAR::DECIMAL(19, 6) * 1000000)::BIGINT) AS created_utc,
    'https://www.forum.example' || permalink AS url,
    coalesce(links[1], url) AS source_url,
    fetched_at,
    run_date,
    sightings.created_utc AS created_seconds
FROM sightings
