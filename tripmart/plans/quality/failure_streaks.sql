WITH runs AS (
    SELECT model_name, test_name, run_at, max(failures) FILTER (status = 'fail') AS worst FROM test_log GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (worst IS NULL) OVER history AS streak, lead(run_at) OVER history AS next_run
    FROM runs
    WINDOW history AS (PARTITION BY model_name, test_name ORDER BY run_at)
)
SELECT
    model_name,
    test_name,
    min(run_at) AS started_at,
    max(run_at) AS last_failed_at,
    count(*) AS failed_runs,
    max(worst) AS max_failures,
    last(next_run ORDER BY run_at) AS recovered_at
FROM numbered
WHERE worst IS NOT NULL
GROUP BY model_name, test_name, streak
