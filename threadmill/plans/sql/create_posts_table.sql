SELECT
    column_name, ordinal, data_type,
    column_name IN ('id', 'text') AS required,
    column_name = 'id' AS is_key,
    CASE WHEN column_name = 'downvotes' THEN '0' END AS default_value,
    filled_rows
FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM posts) ON COLUMNS(*)
    INTO NAME column_name VALUE filled_rows
)
JOIN (
    VALUES
        ('id', 1, 'string'), ('text', 2, 'string'), ('author', 3, 'string'),
        ('subreddit', 4, 'string'), ('upvotes', 5, 'int'), ('downvotes', 6, 'int'),
        ('num_comments', 7, 'int'), ('created_utc', 8, 'timestamp'), ('url', 9, 'string'),
        ('source_url', 10, 'string')
) AS declared (column_name, ordinal, data_type) USING (column_name)
