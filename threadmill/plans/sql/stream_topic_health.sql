SELECT
    msg_partition,
    date_trunc('hour', msg_timestamp) AS hour_start,
    count(*) AS messages,
    coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes,
    count(*) FILTER (NOT is_valid) AS rejected
FROM parsed_messages
GROUP BY msg_partition, hour_start
