WITH used AS (
    SELECT DISTINCT
        id,
        date_trunc('week', created_utc)::DATE AS week_start,
        lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS term
    FROM stored_posts
    WHERE created_utc IS NOT NULL
), counts AS (
    SELECT week_start, term, count(*) AS uses FROM used GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(previous.uses, 0) AS previous_posts
    FROM counts AS this
    LEFT JOIN counts AS previous
        ON previous.term = this.term AND previous.week_start = this.week_start - 7
)
SELECT
    week_start,
    term,
    row_number() OVER (
        PARTITION BY week_start ORDER BY (uses + 1) / (previous_posts + 1) DESC, term
    )::INT AS trend_rank,
    uses AS posts,
    previous_posts,
    (uses + 1) / (previous_posts + 1) AS growth
FROM compared
WHERE uses >= 3 AND week_start > (SELECT date_trunc('week', min(created_utc)) FROM stored_posts)
QUALIFY trend_rank <= 20
