SELECT
    seen.id,
    make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    seen.subreddit,
    count(msg_offset) AS messages,
    min(msg_timestamp) AS first_sent
FROM sightings AS seen
LEFT JOIN valid_messages AS sent
    ON sent.id = seen.id
    AND epoch_us(msg_timestamp) - epoch_us(fetched_at) BETWEEN 0 AND 3600000000
GROUP BY ALL
