SELECT *, 100 * (row_count - previous_count) / nullif(previous_count, 0) AS change_pct
FROM (
    SELECT *, lag(row_count) OVER (PARTITION BY dataset ORDER BY event_time, run_id, row_count) AS previous_count
    FROM (SELECT DISTINCT dataset, run_id, event_time, row_count FROM {{completed_writes}} WHERE row_count IS NOT NULL)
)
WHERE abs(row_count - previous_count) * 20 > previous_count
