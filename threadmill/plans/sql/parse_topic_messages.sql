SELECT * EXCLUDE (msg_timestamp, value_bytes) FROM parsed_messages
