-- Each feed with its effective limit and mark.
SELECT
    subreddit,
    coalesce(any_value(fetch_limit), 10) AS fetch_limit,
    coalesce(max(last_processed), 0) AS mark
FROM feeds LEFT JOIN marks USING (subreddit)
GROUP BY subreddit
