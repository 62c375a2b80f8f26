SELECT *
FROM (
    SELECT job_namespace, job_name, run_id, event_time, unnest(inputs) AS src, dataset AS dst
    FROM {{completed_writes}}
)
WHERE src IS NOT NULL
