SELECT
    entry.key AS field_name,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(entry.type)
        WHEN entry.value::VARCHAR SIMILAR TO '-?\d+' THEN 'integer'
        ELSE 'float'
    END AS json_type,
    count(*) AS messages,
    min(msg_timestamp) AS first_sent,
    max(msg_timestamp) AS last_sent,
    entry.key IN (
        'id', 'text', 'author', 'subreddit', 'upvotes', 'downvotes', 'num_comments', 'created_utc',
        'url', 'source_url'
    ) AS in_table
FROM message_objects, LATERAL json_each(object) AS entry
GROUP BY 1, 2
