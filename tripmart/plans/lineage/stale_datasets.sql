WITH latest AS (
    SELECT dataset, max(event_time) AS written_at FROM {{completed_writes}} GROUP BY ALL
)
SELECT
    built.dataset,
    built.written_at AS built_at,
    count(DISTINCT origin.dataset) AS newer_inputs,
    last(origin.dataset ORDER BY origin.written_at, origin.dataset) AS newest_input,
    (epoch_us(max(origin.written_at)) - epoch_us(built.written_at)) / 1000000 AS behind_seconds
FROM latest AS built
JOIN {{reported_links}} AS link ON link.dst = built.dataset AND link.event_time = built.written_at
JOIN latest AS origin ON origin.dataset = link.src AND origin.written_at > built.written_at
GROUP BY built.dataset, built.written_at
