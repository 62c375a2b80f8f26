-- Of several shortest paths, this takes the one that sorts first at every step back from the model.
WITH RECURSIVE edges AS {{dataset_edges}}, failing AS (
    SELECT model_name, count(DISTINCT test_name) AS failing_tests
    FROM (FROM test_log QUALIFY run_at = max(run_at) OVER (PARTITION BY model_name, test_name))
    WHERE status = 'fail'
    GROUP BY ALL
), paths(model_name, source_dataset, hops, trace_path) USING KEY (model_name, source_dataset) AS (
    SELECT model_name, model_name, 0, model_name FROM failing
    UNION ALL
    SELECT paths.model_name, edges.src, min(paths.hops) + 1, min(edges.src || ' > ' || paths.trace_path)
    FROM paths
    JOIN edges ON edges.dst = paths.source_dataset
    ANTI JOIN recurring.paths AS known ON known.model_name = paths.model_name AND known.source_dataset = edges.src
    GROUP BY paths.model_name, edges.src
)
SELECT model_name, source_dataset, failing_tests, hops, trace_path
FROM failing
LEFT JOIN (FROM paths WHERE hops > 0 AND source_dataset NOT IN (SELECT dst FROM edges)) AS traced USING (model_name)
