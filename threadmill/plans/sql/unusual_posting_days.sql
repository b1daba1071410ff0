WITH counts AS (
    SELECT subreddit, created_utc::DATE AS created_date, count(*) AS posts
    FROM stored_posts
    WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL
    GROUP BY subreddit, created_date
),
judged AS (
    SELECT DISTINCT subreddit, created_date + later::INT AS created_date
    FROM counts, range(15) AS days (later)
    QUALIFY counts.created_date + later::INT
        BETWEEN min(counts.created_date) OVER (PARTITION BY subreddit) + 14
        AND max(counts.created_date) OVER ()
),
history AS (
    SELECT
        judged.subreddit,
        judged.created_date,
        median(coalesce(posts, 0)::DOUBLE) AS usual,
        mad(coalesce(posts, 0)::DOUBLE) AS spread
    FROM judged
    CROSS JOIN range(1, 15) AS days (earlier)
    LEFT JOIN counts
        ON counts.subreddit = judged.subreddit
        AND counts.created_date = judged.created_date - earlier::INT
    GROUP BY judged.subreddit, judged.created_date
)
SELECT
    subreddit,
    created_date,
    coalesce(counts.posts, 0) AS posts,
    usual,
    spread,
    CASE
        WHEN coalesce(counts.posts, 0) - usual > 3 * greatest(spread, 1) THEN 'spike'
        WHEN usual - coalesce(counts.posts, 0) > 3 * greatest(spread, 1) THEN 'drop'
        ELSE 'normal'
    END AS status
FROM history
LEFT JOIN counts USING (subreddit, created_date)
WHERE counts.posts > 0 OR usual > 0
