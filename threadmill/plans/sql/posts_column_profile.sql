WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_posts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE posts)
)
SELECT
    column_name,
    count(cells.column_name) AS total_rows,
    total_rows - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_values,
    CASE WHEN is_text THEN count(*) FILTER (value = '') END AS empty_rows,
    CASE WHEN is_text THEN max(length(value))::INT END AS max_length
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_text
