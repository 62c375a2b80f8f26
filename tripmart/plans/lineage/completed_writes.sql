SELECT job_namespace, job_name, run_id, event_time, inputs, written.dataset, written.row_count
FROM (SELECT *, unnest(outputs) AS written FROM run_events WHERE event_type = 'COMPLETE')
WHERE written.dataset IS NOT NULL
