WITH deleted AS (
    SELECT id FROM sightings GROUP BY id HAVING arg_max(author IS NULL, fetched_at)
), flagged AS (
    SELECT *, coalesce(author <> 'None', false) AND id IN (SELECT id FROM deleted) AS erased
    FROM posts
)
SELECT id, if(erased, 'None', author) AS author, erased FROM flagged
