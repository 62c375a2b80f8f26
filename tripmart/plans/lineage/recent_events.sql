SELECT job_namespace, CAST(row_number() OVER latest_first AS INTEGER) AS event_rank, * EXCLUDE (job_namespace)
FROM (SELECT DISTINCT job_namespace, job_name, run_id, event_type, event_time FROM run_events)
WINDOW latest_first AS (PARTITION BY job_namespace ORDER BY event_time DESC, run_id, job_name, event_type NULLS LAST)
QUALIFY event_rank <= 5
