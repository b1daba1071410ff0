WITH aged AS (
    SELECT
        subreddit,
        least((epoch_us(fetched_at) - epoch_us(created_utc)) // 21600000000 * 6, 168) AS age_hours,
        upvotes,
        max(upvotes) OVER post AS peak
    FROM sighted_posts
    WHERE upvotes IS NOT NULL
        AND created_seconds > 0
        AND epoch_us(created_utc) <= epoch_us(fetched_at)
    WINDOW post AS (PARTITION BY id)
    QUALIFY peak > 0 AND count(*) OVER post > 1
)
SELECT subreddit, age_hours::INT AS age_hours, count(*) AS sightings, avg(upvotes / peak) AS mean_share
FROM aged
GROUP BY ALL
