SELECT
    consumer,
    msg_partition,
    committed_offset,
    max(msg_offset) + 1 AS end_offset,
    count(msg_offset) FILTER (is_pending) AS messages_behind,
    make_timestamp(min(sent) FILTER (is_pending)) AS oldest_pending,
    coalesce((max(sent) - min(sent) FILTER (is_pending)) // 1000000, 0) AS seconds_behind,
    coalesce(committed_offset NOT BETWEEN min(msg_offset) AND end_offset, false) AS out_of_range
FROM (
    SELECT
        *,
        epoch_us(msg_timestamp) AS sent,
        committed_offset IS NULL OR msg_offset >= committed_offset AS is_pending
    FROM (SELECT DISTINCT consumer FROM consumer_offsets)
    CROSS JOIN (
        SELECT msg_partition FROM consumer_offsets UNION SELECT msg_partition FROM topic_messages
    )
    LEFT JOIN (
        SELECT
            consumer,
            msg_partition,
            last(committed_offset ORDER BY committed_at, commit_id) AS committed_offset
        FROM consumer_offsets
        GROUP BY consumer, msg_partition
    ) USING (consumer, msg_partition)
    LEFT JOIN topic_messages USING (msg_partition)
)
GROUP BY consumer, msg_partition, committed_offset
