WITH saves AS (
    SELECT DISTINCT
        *,
        EXISTS (
            SELECT 1 FROM marks AS earlier
            WHERE earlier.subreddit = later.subreddit
                AND earlier.saved_at < later.saved_at
                AND earlier.last_processed > later.last_processed
        ) AS fell
    FROM marks AS later
), newest AS (
    SELECT subreddit, max(created_utc) AS newest_seen FROM submissions GROUP BY subreddit
)
SELECT
    subreddit,
    subreddit IN (SELECT subreddit FROM feeds) AS followed,
    max(last_processed) AS mark,
    count(*) FILTER (fell) AS regressions,
    newest_seen,
    CASE
        WHEN mark IS NULL THEN 'no_mark'
        WHEN newest_seen IS NULL THEN 'no_posts'
        WHEN mark > newest_seen THEN 'ahead'
        WHEN mark = newest_seen THEN 'current'
        ELSE 'behind'
    END AS status
FROM (SELECT subreddit FROM feeds UNION SELECT subreddit FROM marks)
LEFT JOIN saves USING (subreddit)
LEFT JOIN newest USING (subreddit)
GROUP BY subreddit, newest_seen
