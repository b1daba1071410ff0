SELECT
    *,
    created_utc::DATE AS created_date,
    strftime(created_utc, '%Y-%m-%d %H:%M:%S UTC') AS date_text
FROM stored_posts
