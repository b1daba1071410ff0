WITH runs AS (
    SELECT
        subreddit,
        run_date,
        lag(run_date) OVER in_order AS previous_date,
        list(id) AS ids,
        lag(list(id), 1, []) OVER in_order AS previous_ids
    FROM daily_listings
    GROUP BY subreddit, run_date
    WINDOW in_order AS (PARTITION BY subreddit ORDER BY run_date)
)
SELECT
    subreddit, run_date, previous_date,
    len(ids) - stayed AS entered, stayed, len(previous_ids) - stayed AS departed
FROM (SELECT *, len(list_intersect(ids, previous_ids)) AS stayed FROM runs)
