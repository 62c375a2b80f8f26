SELECT
    job_namespace,
    job_name,
    src AS src_dataset,
    dst AS dst_dataset,
    count(DISTINCT run_id) AS runs,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    bool_or(event_time = last_run) AS is_current
FROM {{reported_links}} AS links
JOIN (
    SELECT job_namespace, job_name, max(event_time) AS last_run
    FROM run_events
    WHERE event_type = 'COMPLETE'
    GROUP BY ALL
) AS jobs USING (job_namespace, job_name)
GROUP BY ALL
