SELECT *, bool_and(success) OVER () AS suite_success
FROM ({{check_distance_range}} UNION ALL {{check_duration_range}})
