SELECT
    run_at,
    model_name,
    count(*) AS results,
    count(*) FILTER (status = 'pass') AS passed,
    count(*) FILTER (status = 'warn') AS warned,
    count(*) FILTER (status = 'fail') AS failed,
    CAST(sum(failures) AS BIGINT) AS failures,
    failed = 0 AS success
FROM (SELECT DISTINCT * FROM test_log)
GROUP BY run_at, model_name
