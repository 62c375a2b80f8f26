SELECT
    model_name, test_name, run_at, status, failures,
    max(run_at) FILTER (status = 'pass') OVER (PARTITION BY model_name, test_name) AS last_pass_at
FROM test_log
QUALIFY row_number() OVER (PARTITION BY model_name, test_name ORDER BY run_at DESC, failures DESC, status) = 1
