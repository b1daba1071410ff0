SELECT
    ['community_hour', 'community', 'hour', 'all'][grouping(community, hour_of_day) + 1] AS grain,
    coalesce(community, '*') AS subreddit,
    coalesce(hour_of_day, -1)::INT AS utc_hour,
    count(*) AS posts,
    median(upvotes::DOUBLE) AS median_upvotes
FROM (SELECT subreddit AS community, hour(created_utc) AS hour_of_day, upvotes FROM stored_posts)
WHERE community IS NOT NULL AND hour_of_day IS NOT NULL
GROUP BY CUBE (community, hour_of_day)
HAVING count(*) > 0
