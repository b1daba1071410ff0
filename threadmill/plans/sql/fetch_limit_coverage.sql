SELECT
    subreddit,
    candidate_limit,
    count(DISTINCT id) AS posts_seen,
    count(DISTINCT id) FILTER (listing_rank <= candidate_limit) AS posts_reached,
    posts_reached / posts_seen AS coverage
FROM (SELECT *, unnest([10, 25, 100, 1000]) AS candidate_limit FROM daily_ranks)
GROUP BY subreddit, candidate_limit
