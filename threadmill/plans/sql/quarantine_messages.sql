SELECT
    msg_partition,
    msg_offset,
    parsed.msg_timestamp,
    CASE
        WHEN coalesce(parsed.value_bytes, 0) = 0 THEN 'empty'
        WHEN object IS NULL THEN 'malformed'
        WHEN id IS NULL THEN 'missing_id'
        ELSE 'missing_text'
    END AS reject_reason,
    id,
    parsed.value_bytes
FROM parsed_messages AS parsed JOIN message_objects USING (msg_partition, msg_offset)
WHERE NOT is_valid
