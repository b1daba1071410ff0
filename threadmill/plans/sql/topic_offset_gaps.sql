SELECT
    msg_partition,
    lag(msg_offset) OVER in_order + 1 AS gap_start,
    msg_offset - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing,
    make_timestamp(epoch_us(lag(msg_timestamp) OVER in_order)) AS time_before,
    make_timestamp(epoch_us(msg_timestamp)) AS time_after
FROM topic_messages
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
