SELECT id, msg_partition, msg_offset, msg_timestamp, value_bytes, copies - 1 AS copies_dropped
FROM valid_messages
WHERE copy = 1
