"""DuckDB SQL reference implementations of selected queries, written for clarity rather than scale."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, place, words[place] AS word, words[place:place + 12] AS passage
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM texts)
),
judged AS (
    SELECT *, len(passage) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM places
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut
    FROM judged
),
bounded AS (
    SELECT *, cut AND NOT lag(cut, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256,
    count(word) FILTER (opens) AS n_intervals
FROM texts
LEFT JOIN bounded USING (doc_id)
GROUP BY doc_id
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE lowered AS (
    SELECT
        doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
texts AS (SELECT doc_id, {_WORDS} AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, words[place:place + 3] AS shingle
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM texts)
    WHERE place = 1 OR place + 3 <= len(words)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one
    JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(member) AS component_id
FROM reached
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

QUALITY_VERDICTS = rf"""
WITH texts AS (SELECT doc_id, source, coalesce(text, '') AS body, {_WORDS} AS words FROM documents),
repeats AS (
    SELECT doc_id, count(DISTINCT place + later) AS n_repeat_words
    FROM (
        SELECT doc_id, place
        FROM (SELECT *, generate_subscripts(words, 1) AS place FROM texts)
        WHERE place + 2 <= len(words)
        QUALIFY count(*) OVER (PARTITION BY doc_id, words[place:place + 2]) > 1
    ), range(3) AS offsets (later)
    GROUP BY doc_id
),
lines AS (
    SELECT
        *,
        trim(regexp_replace(
            regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[\x20\x09-\x0D]+', ' ', 'g'
        ), ' ') AS normal
    FROM (
        SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
        FROM texts
    )
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
line_counts AS (
    SELECT
        doc_id,
        count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (is_boilerplate) AS n_removed_lines,
        sum(length(line)) FILTER (is_boilerplate)::BIGINT AS removed_chars
    FROM (
        SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal) > greatest(
            5,
            if(length(normal) < 160, 0.002, 0.05)
                * count(DISTINCT content) OVER (PARTITION BY source)
        ) AS is_boilerplate
        FROM lines
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(n_dup_lines, 0) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 2 * coalesce(n_repeat_words, 0) > n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(removed_chars, 0) <= length(body) AS kept,
    coalesce(n_removed_lines, 0) AS n_removed_lines,
    coalesce(removed_chars, 0) AS removed_chars
FROM texts
LEFT JOIN repeats USING (doc_id)
LEFT JOIN line_counts USING (doc_id)
"""
