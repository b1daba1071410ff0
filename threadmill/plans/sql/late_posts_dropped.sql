SELECT
    id, subreddit, run_date, created_seconds AS created_utc, mark,
    mark - created_seconds AS seconds_behind
FROM daily_listings
WHERE created_seconds <= mark
    AND id NOT IN (SELECT id FROM daily_listings WHERE created_seconds > mark)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date) = 1
