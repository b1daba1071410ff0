WITH flagged AS (
    SELECT
        author, id, created_utc,
        epoch_us(created_utc) - lag(epoch_us(created_utc)) OVER (
            PARTITION BY author ORDER BY created_utc
        ) > 1800000000 AS starts
    FROM valid_messages
    WHERE author <> 'None' AND created_utc IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY author ORDER BY created_utc) AS session
    FROM flagged
)
SELECT
    author, min(created_utc) AS first_post, max(created_utc) AS last_post,
    count(DISTINCT id) AS posts
FROM numbered
GROUP BY author, session
HAVING count(DISTINCT id) > 1
