WITH runs AS (
    SELECT
        parent_run_id, run_id, job_namespace, job_name,
        last(event_type ORDER BY event_time, type_rank) AS run_state,
        min(event_time) FILTER (event_type = 'START') AS started_at,
        max(event_time) FILTER (event_type IN ('COMPLETE', 'ABORT', 'FAIL')) AS ended_at
    FROM {{typed_events}}
    GROUP BY parent_run_id, run_id, job_namespace, job_name
)
SELECT
    coalesce(parent.run_id, task.parent_run_id) AS run_id,
    parent.job_namespace,
    parent.job_name,
    parent.run_state,
    parent.started_at,
    parent.ended_at,
    (epoch_us(parent.ended_at) - epoch_us(parent.started_at)) / 1000000 AS duration_seconds,
    count(task.run_id) AS tasks,
    count(*) FILTER (task.run_state = 'COMPLETE') AS completed,
    count(*) FILTER (task.run_state IN ('ABORT', 'FAIL')) AS failed,
    count(*) FILTER (task.run_state IN ('START', 'RUNNING')) AS unfinished,
    first(task.job_name ORDER BY task.ended_at, task.job_name) FILTER (task.run_state IN ('ABORT', 'FAIL'))
        AS first_failed_job
FROM (FROM runs WHERE parent_run_id IS NULL) AS parent
FULL JOIN (FROM runs WHERE parent_run_id IS NOT NULL) AS task ON task.parent_run_id = parent.run_id
GROUP BY ALL
