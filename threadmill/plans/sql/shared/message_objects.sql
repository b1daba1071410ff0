-- Every message with its JSON object, or null. Bytes that are no UTF-8 become U+FFFD.
SELECT
    msg_partition,
    msg_offset,
    make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
    octet_length(msg_value)::INT AS value_bytes,
    CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS object
FROM (
    SELECT
        *,
        coalesce(try(decode(msg_value)), decode(unhex(array_to_string(list_transform(
            regexp_extract_all(
                hex(msg_value), '(C[2-F]|D.)[8-B].|E.([8-B].){2}|F[0-4]([8-B].){3}|..'
            ),
            lambda unit: if(length(unit) = 2 AND unit >= '80', 'EFBFBD', unit)
        ), '')))) AS body
    FROM topic_messages
)
