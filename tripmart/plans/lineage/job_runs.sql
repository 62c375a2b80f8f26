SELECT
    job_namespace,
    job_name,
    count(DISTINCT run_id) AS runs,
    count(DISTINCT run_id) FILTER (event_type = 'FAIL') AS failed_runs,
    last(run_id ORDER BY event_time, type_rank, run_id) AS latest_run_id,
    last(event_type ORDER BY event_time, type_rank) AS latest_state,
    max(event_time) AS latest_time
FROM {{typed_events}}
GROUP BY ALL
