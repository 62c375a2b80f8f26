WITH failing AS (
    SELECT DISTINCT
        model_name,
        test_name,
        nullif(regexp_extract(test_name, '(?s)^(not_null|unique|accepted_values|in_range)_(.+)', 2), '') AS column_name
    FROM (FROM test_log QUALIFY run_at = max(run_at) OVER (PARTITION BY model_name, test_name))
    WHERE status = 'fail'
)
SELECT failing.*, origin_dataset, origin_column, hops
FROM failing
LEFT JOIN {{column_lineage}} AS traced ON traced.dataset = model_name AND traced.column_name = failing.column_name
