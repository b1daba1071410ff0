WITH hosted AS (
    SELECT
        *,
        regexp_replace(translate(
            regexp_extract(source_url, '^https?://([^/?#:]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), '^www\.', '') AS host
    FROM posts
)
SELECT
    host,
    count(*) AS posts,
    count(DISTINCT source_url) AS links,
    count(DISTINCT subreddit) AS communities,
    avg(upvotes) AS mean_upvotes,
    count(*) / sum(count(*)) OVER () AS post_share
FROM hosted
WHERE host <> ''
GROUP BY host
