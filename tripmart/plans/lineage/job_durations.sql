SELECT
    job_namespace,
    job_name,
    count(*) AS timed_runs,
    list_sort(list(duration_seconds))[(count(*) + 1) // 2] AS median_seconds,
    list_sort(list(duration_seconds))[(count(*) * 95 + 99) // 100] AS p95_seconds,
    max(duration_seconds) AS max_seconds
FROM {{stream_run_states}}
WHERE run_state = 'COMPLETE' AND duration_seconds >= 0
GROUP BY job_namespace, job_name
