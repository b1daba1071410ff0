-- Each followed community's posts in hot order, with the feed's limit and mark.
SELECT
    *,
    row_number() OVER (PARTITION BY subreddit ORDER BY hot_score DESC NULLS LAST, id) AS hot_rank
FROM (
    SELECT
        *,
        coalesce(upvotes, 0)::DOUBLE AS votes,
        round_even(1e7 * (
            sign(votes) * log10(greatest(abs(votes), 1)) + (created_seconds - 1134028003) / 45000
        ), 0) / 1e7 AS hot_score
    FROM latest_posts JOIN feed_marks USING (subreddit)
)
