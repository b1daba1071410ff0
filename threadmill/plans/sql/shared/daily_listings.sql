-- Each feed's daily top posts, with the mark that the day's run starts from.
SELECT
    daily_ranks.*,
    coalesce(max(created_seconds) OVER (
        PARTITION BY subreddit ORDER BY run_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0) AS mark
FROM daily_ranks JOIN feeds USING (subreddit)
WHERE listing_rank <= coalesce(fetch_limit, 10)
