-- PageRank is proportional to the sum, over all path lengths, of the damped weight that arrives.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT subreddit FROM posts WHERE subreddit IS NOT NULL
), edges AS (
    SELECT
        citing.subreddit AS source,
        cited.subreddit AS target,
        count(*) AS weight,
        count(*) / sum(count(*)) OVER (PARTITION BY citing.subreddit) AS share
    FROM posts AS citing JOIN posts AS cited ON citing.source_url = cited.url
    WHERE citing.subreddit <> cited.subreddit
    GROUP BY citing.subreddit, cited.subreddit
), arrivals AS (
    SELECT 0 AS steps, subreddit, 1::DOUBLE AS mass FROM nodes
    UNION ALL
    SELECT steps + 1, target, 0.85 * sum(mass * share)
    FROM arrivals JOIN edges ON source = subreddit
    WHERE steps < 220
    GROUP BY steps, target
)
SELECT
    subreddit,
    (SELECT coalesce(sum(weight), 0) FROM edges WHERE target = subreddit)::BIGINT AS citations_in,
    (SELECT coalesce(sum(weight), 0) FROM edges WHERE source = subreddit)::BIGINT AS citations_out,
    sum(mass) / sum(sum(mass)) OVER () AS link_rank
FROM arrivals
GROUP BY subreddit
