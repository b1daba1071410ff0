WITH flagged AS (
    SELECT
        *,
        [score, num_comments] IS DISTINCT FROM
            lag([score, num_comments]) OVER (PARTITION BY id ORDER BY fetched_at) AS starts
    FROM sightings
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY id ORDER BY fetched_at)::INT AS version
    FROM flagged
)
SELECT
    id, version, score, num_comments,
    make_timestamp(epoch_us(min(fetched_at))) AS valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY id, version, score, num_comments
