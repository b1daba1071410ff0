-- The messages that can be stored, numbered per id in order of arrival.
SELECT
    *,
    row_number() OVER (PARTITION BY id ORDER BY msg_timestamp, msg_partition, msg_offset) AS copy,
    count(*) OVER (PARTITION BY id) AS copies
FROM parsed_messages
WHERE is_valid
