SELECT
    job_namespace,
    job_name,
    run_id,
    last(event_type ORDER BY event_time, type_rank) AS run_state,
    min(event_time) FILTER (event_type = 'START') AS started_at,
    max(event_time) FILTER (event_type IN ('COMPLETE', 'ABORT', 'FAIL')) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1000000 AS duration_seconds
FROM {{typed_events}}
GROUP BY job_namespace, job_name, run_id
