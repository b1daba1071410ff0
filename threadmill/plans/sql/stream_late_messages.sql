WITH compared AS (
    SELECT
        msg_partition,
        msg_offset,
        epoch_us(msg_timestamp) AS sent,
        max(epoch_us(msg_timestamp)) OVER (
            PARTITION BY msg_partition ORDER BY msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
    FROM topic_messages
)
SELECT
    msg_partition,
    msg_offset,
    make_timestamp(sent) AS msg_timestamp,
    make_timestamp(newest) AS newest_before,
    (newest - sent) // 1000000 AS seconds_late
FROM compared
WHERE newest - sent > 600000000
