-- Distinct sightings, each with the UTC date of its poll and the links in its body.
SELECT DISTINCT
    *,
    make_timestamp(epoch_us(fetched_at))::DATE AS run_date,
    regexp_extract_all(selftext, 'https?://[^\pZ\x09-\x0D\x1C-\x1F\x{85}]+') AS links
FROM submissions
