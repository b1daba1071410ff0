-- Every message as typed fields.
SELECT
    * EXCLUDE (object, sent, micros),
    object ->> 'id' AS id,
    object ->> 'title' AS title,
    object ->> 'author' AS author,
    object ->> 'subreddit' AS subreddit,
    try_cast(regexp_extract(object -> 'upvotes', '^-?\d+$') AS INT) AS upvotes,
    try_cast(regexp_extract(object -> 'downvotes', '^-?\d+$') AS INT) AS downvotes,
    try_cast(regexp_extract(object -> 'num_comments', '^-?\d+$') AS INT) AS num_comments,
    CASE
        WHEN micros BETWEEN -62135596800000000 AND 253402300799999999
            THEN make_timestamp(micros::BIGINT)
    END AS created_utc,
    object ->> 'url' AS url,
    object ->> 'source_url' AS source_url,
    object ->> 'text' AS text,
    id IS NOT NULL AND text IS NOT NULL AS is_valid
FROM (
    SELECT
        *,
        object ->> 'created_utc' AS sent,
        CASE
            WHEN sent SIMILAR TO '\d{4}-.*T.*(Z|[+-][\d:]+)'
                THEN epoch_us(try_cast(sent AS TIMESTAMPTZ))
            WHEN sent SIMILAR TO '\d{4}-.*T.*' THEN epoch_us(try_cast(sent AS TIMESTAMP))
            ELSE try_cast(sent AS DECIMAL(24, 6)) * 1000000
        END AS micros
    FROM message_objects
)
