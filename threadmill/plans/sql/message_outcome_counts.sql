WITH outcomes AS (
    SELECT
        msg_timestamp::DATE AS msg_date,
        CASE
            WHEN NOT is_valid THEN 'rejected'
            WHEN id IN (SELECT id FROM posts) THEN 'already_stored'
            WHEN copy = 1 THEN 'inserted'
            ELSE 'repeated'
        END AS outcome
    FROM parsed_messages
    LEFT JOIN (SELECT msg_partition, msg_offset, copy FROM valid_messages)
        USING (msg_partition, msg_offset)
)
SELECT
    msg_date,
    count(*) AS messages,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'already_stored') AS already_stored,
    count(*) FILTER (outcome = 'repeated') AS repeated,
    count(*) FILTER (outcome = 'inserted') AS inserted
FROM outcomes
GROUP BY msg_date
