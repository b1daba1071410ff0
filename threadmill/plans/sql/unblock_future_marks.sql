WITH blocked AS (
    SELECT
        subreddit,
        max(last_processed) AS blocking_mark,
        coalesce(
            max(last_processed) FILTER (last_processed <= floor(epoch(saved_at)) + 86400), 0
        ) AS sound_mark
    FROM marks
    GROUP BY subreddit
    HAVING sound_mark < blocking_mark
)
SELECT
    subreddit,
    blocking_mark,
    sound_mark AS mark,
    count(*) FILTER (created_seconds > sound_mark AND created_seconds <= blocking_mark) AS released
FROM blocked LEFT JOIN current_listing USING (subreddit)
GROUP BY subreddit, blocking_mark, sound_mark
