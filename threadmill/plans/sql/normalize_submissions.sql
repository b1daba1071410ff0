SELECT * EXCLUDE (run_date, created_seconds)
    REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at)
FROM sighted_posts
