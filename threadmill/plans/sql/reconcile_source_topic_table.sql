WITH seen AS (
    SELECT id, count(DISTINCT fetched_at) AS polls FROM submissions GROUP BY id
), sent AS (
    SELECT DISTINCT id, copies FROM valid_messages
)
SELECT
    id,
    coalesce(polls, 0) AS sightings,
    coalesce(copies, 0) AS messages,
    text IS NOT NULL AS is_stored,
    CASE
        WHEN is_stored THEN if(messages > 0, 'loaded', 'stored_only')
        ELSE if(messages > 0, 'pending', 'unpublished')
    END AS status
FROM seen FULL JOIN sent USING (id) FULL JOIN posts USING (id)
