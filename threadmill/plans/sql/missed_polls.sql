WITH expected AS (
    SELECT
        subreddit,
        unnest((
            SELECT generate_series(min(run_date), max(run_date), INTERVAL 1 DAY) FROM sightings
        ))::DATE AS day
    FROM feeds
    WHERE subreddit IN (SELECT subreddit FROM submissions)
), missed AS (
    SELECT *, day - row_number() OVER (PARTITION BY subreddit ORDER BY day)::INT AS stretch
    FROM (SELECT * FROM expected EXCEPT SELECT subreddit, run_date FROM sightings)
)
SELECT subreddit, min(day) AS first_missed, max(day) AS last_missed, count(*)::INT AS missed_days
FROM missed
GROUP BY subreddit, stretch
