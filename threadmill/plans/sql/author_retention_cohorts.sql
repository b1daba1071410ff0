WITH weeks AS (
    SELECT DISTINCT author, date_trunc('week', created_utc)::DATE AS week_start
    FROM stored_posts
    WHERE created_utc IS NOT NULL AND author <> 'None'
), cohorts AS (
    SELECT
        author,
        min(week_start) AS cohort_week,
        count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM weeks
    GROUP BY author
)
SELECT
    cohort_week,
    ((week_start - cohort_week) // 7)::INT AS weeks_later,
    count(*) AS active_authors,
    cohort_size,
    count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (author)
GROUP BY cohort_week, weeks_later, cohort_size
