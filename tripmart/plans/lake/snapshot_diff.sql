WITH earlier AS (
    SELECT source_file, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance, total_amount
    FROM {{first_deliveries}}
), later AS (
    SELECT source_file, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance, total_amount
    FROM {{corrected_rows}}
)
SELECT *, 'added' AS change_type, count(*) AS copies FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL
UNION ALL
SELECT *, 'removed', count(*) FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL
