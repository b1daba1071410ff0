WITH originals AS (
    SELECT source_url, id AS original_id, created_utc AS original_created
    FROM stored_posts
    WHERE source_url <> '' AND created_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY created_utc, id) = 1
)
SELECT msg_partition, msg_offset, id, source_url, original_id, original_created
FROM valid_messages JOIN originals USING (source_url)
WHERE original_id <> id AND original_created < created_utc
