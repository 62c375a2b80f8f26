-- The events of a known type, with the rank that orders them at equal times.
SELECT *, list_position(['START', 'RUNNING', 'COMPLETE', 'ABORT', 'FAIL'], event_type) AS type_rank
FROM run_events
WHERE type_rank IS NOT NULL
