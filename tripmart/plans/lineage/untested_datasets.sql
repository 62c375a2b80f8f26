WITH RECURSIVE completed AS (FROM run_events WHERE event_type = 'COMPLETE'),
writes AS (SELECT inputs, event_time, unnest(outputs).dataset AS dataset FROM completed),
links AS (SELECT DISTINCT unnest(inputs) AS src, dataset AS dst FROM writes),
datasets AS (
    SELECT dataset, max(event_time) AS written_at
    FROM (FROM writes UNION ALL BY NAME SELECT unnest(inputs) AS dataset FROM completed)
    WHERE dataset IS NOT NULL
    GROUP BY ALL
),
reached(dataset, node) AS (
    SELECT dataset, dataset FROM datasets
    UNION
    SELECT dataset, dst FROM reached JOIN links ON node = src WHERE dst IS NOT NULL
)
SELECT dataset, if(tested_at IS NULL, 'never_tested', 'written_since') AS reason, written_at, tested_at, dependents
FROM datasets
JOIN (SELECT dataset, count(*) - 1 AS dependents FROM reached GROUP BY ALL) USING (dataset)
LEFT JOIN (SELECT model_name AS dataset, max(run_at) AS tested_at FROM test_log GROUP BY ALL) USING (dataset)
WHERE tested_at IS NULL OR written_at > tested_at
