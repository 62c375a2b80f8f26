SELECT failed.*, job_namespace, job_name, run_id, event_time AS written_at
FROM (
    SELECT run_at, model_name, test_name, max(failures) AS failures FROM test_log WHERE status = 'fail' GROUP BY ALL
) AS failed
LEFT JOIN {{completed_writes}} AS writes ON dataset = model_name AND event_time <= run_at
QUALIFY row_number() OVER (
    PARTITION BY run_at, model_name, test_name
    ORDER BY event_time DESC, run_id DESC, job_namespace DESC, job_name DESC
) = 1
