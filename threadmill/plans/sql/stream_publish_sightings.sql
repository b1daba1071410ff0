WITH listed AS (
    SELECT * FROM sightings JOIN feeds USING (subreddit)
    QUALIFY row_number() OVER (
        PARTITION BY subreddit, fetched_at ORDER BY score DESC NULLS LAST, id
    ) <= coalesce(fetch_limit, 10)
)
SELECT
    id,
    make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    subreddit,
    created_utc,
    coalesce(max(created_utc) OVER (
        PARTITION BY subreddit ORDER BY epoch_us(listed.fetched_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS mark_before
FROM listed
QUALIFY created_utc > mark_before
