WITH members AS (
    SELECT subreddit, author, count(*) OVER (PARTITION BY subreddit) AS size
    FROM posts
    WHERE subreddit IS NOT NULL AND author <> 'None'
    GROUP BY subreddit, author
), overlaps_found AS (
    SELECT
        a.subreddit,
        b.subreddit AS neighbour,
        count(*) AS shared_authors,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM members AS a JOIN members AS b ON a.author = b.author AND a.subreddit <> b.subreddit
    GROUP BY a.subreddit, b.subreddit, a.size, b.size
)
SELECT
    subreddit,
    neighbour,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY jaccard DESC, neighbour
    )::INT AS neighbour_rank,
    shared_authors,
    jaccard
FROM overlaps_found
QUALIFY neighbour_rank <= 10
