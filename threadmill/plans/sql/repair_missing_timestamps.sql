WITH sent AS (
    SELECT id, arg_min(created_utc, copy) AS sent_time
    FROM valid_messages WHERE created_utc IS NOT NULL GROUP BY id
), seen AS (
    SELECT id, arg_max(created_utc, fetched_at) AS seen_time
    FROM sighted_posts WHERE created_seconds > 0 GROUP BY id
)
SELECT
    id,
    coalesce(sent_time, seen_time) AS created_utc,
    CASE
        WHEN sent_time IS NOT NULL THEN 'topic'
        WHEN seen_time IS NOT NULL THEN 'submissions'
        ELSE 'none'
    END AS repaired_from
FROM posts LEFT JOIN sent USING (id) LEFT JOIN seen USING (id)
WHERE posts.created_utc IS NULL
