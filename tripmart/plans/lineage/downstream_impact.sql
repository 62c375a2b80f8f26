WITH RECURSIVE taint(dataset, since) AS (
    SELECT 'core.lake_trips', TIMESTAMP '2023-01-15 10:00:00'
    UNION
    SELECT dst, event_time FROM taint JOIN {{reported_links}} AS links ON src = dataset AND event_time >= since
)
SELECT dataset, min(since) AS tainted_at FROM taint GROUP BY ALL
