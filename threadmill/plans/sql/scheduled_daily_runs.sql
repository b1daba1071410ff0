WITH inserts AS (
    SELECT id, min(run_date) AS run_date, true AS is_insert
    FROM daily_listings
    WHERE created_seconds > mark AND text IS NOT NULL AND id NOT IN (SELECT id FROM posts)
    GROUP BY id
)
SELECT
    run_date,
    subreddit,
    count(*) AS listed,
    count(*) FILTER (created_seconds > mark) AS published,
    count(is_insert) AS inserted,
    mark AS mark_before,
    coalesce(max(created_seconds) FILTER (created_seconds > mark), mark) AS mark_after
FROM daily_listings LEFT JOIN inserts USING (id, run_date)
GROUP BY run_date, subreddit, mark
