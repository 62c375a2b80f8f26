-- Each document's words, its source's words, and its source's target in the mix.
-- Sources that would pass three times their size are capped, one pass after another, until none is left.
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT
        source,
        sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
),
passes(words_per_weight) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (
        SELECT (sum(source_size) - coalesce(sum(3 * source_size) FILTER (capped), 0)) / sum(weight) FILTER (NOT capped)
        FROM (SELECT *, weight * words_per_weight > 3 * source_size AS capped FROM sources)
    )
    FROM passes
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(words_per_weight) FROM passes)) AS target
FROM sized
JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
