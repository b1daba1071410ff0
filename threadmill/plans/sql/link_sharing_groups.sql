-- Each author takes the smallest label among their partners until no label falls any more.
WITH RECURSIVE shares AS (
    SELECT DISTINCT author, source_url
    FROM posts
    WHERE author <> 'None'
        AND regexp_matches(source_url, '^https?://')
        AND NOT starts_with(source_url, 'https://www.forum.example/')
), partners AS (
    SELECT DISTINCT a.author, b.author AS partner
    FROM shares AS a JOIN shares AS b USING (source_url)
), labelled (author, group_id) USING KEY (author) AS (
    SELECT DISTINCT author, author FROM posts WHERE author <> 'None'
    UNION ALL
    SELECT partner, min(changed.group_id)
    FROM labelled AS changed
    JOIN partners USING (author)
    JOIN recurring.labelled AS known ON known.author = partner
    WHERE changed.group_id < known.group_id
    GROUP BY partner
)
SELECT author, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labelled
