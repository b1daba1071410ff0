-- Walks down from the roots, so it never enters a ring.
WITH RECURSIVE linked AS (
    SELECT child.id, child.source_url, min(parent.id) AS parent_id
    FROM posts AS child
    LEFT JOIN posts AS parent ON parent.url = nullif(child.source_url, child.url)
    GROUP BY child.id, child.source_url
), rooted AS (
    SELECT id, id AS root_id, 0 AS depth, source_url AS root_source_url
    FROM linked
    WHERE parent_id IS NULL
    UNION ALL
    SELECT linked.id, root_id, depth + 1, root_source_url
    FROM rooted JOIN linked ON parent_id = rooted.id
)
SELECT id, parent_id, root_id, depth, root_source_url FROM linked LEFT JOIN rooted USING (id)
