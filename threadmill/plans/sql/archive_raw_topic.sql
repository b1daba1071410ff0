SELECT
    msg_partition,
    msg_offset,
    topic,
    make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
    timestamp_type,
    make_timestamp(epoch_us(msg_timestamp))::DATE AS archive_date,
    octet_length(msg_key)::INT AS key_bytes,
    octet_length(msg_value)::INT AS value_bytes,
    sha256(msg_value) AS value_sha256
FROM topic_messages
