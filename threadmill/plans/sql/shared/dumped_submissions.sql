-- The dump lines that are JSON objects with an id.
SELECT
    line_id,
    object ->> 'id' AS id,
    object ->> 'title' AS title,
    object ->> 'selftext' AS selftext,
    object ->> 'url' AS url,
    object ->> 'permalink' AS permalink,
    object ->> 'author' AS author,
    object ->> 'subreddit' AS subreddit,
    try_cast(regexp_extract(object -> 'score', '^-?\d+$') AS INT) AS score,
    try_cast(regexp_extract(object -> 'num_comments', '^-?\d+$') AS INT) AS num_comments,
    try_cast(regexp_extract(object -> 'created_utc', '^-?\d.*') AS DOUBLE) AS created_utc
FROM (
    SELECT line_id, CASE WHEN try(json_type(raw_line)) = 'OBJECT' THEN raw_line END AS object
    FROM dump_lines
)
WHERE id IS NOT NULL
