WITH edition AS (
    SELECT zone_id, zone_name, borough, service_zone
    FROM {{seed_zones}}
    QUALIFY line_no = max(line_no) OVER (PARTITION BY zone_id)
), dimension AS {{dim_zones}}, merged AS (
    SELECT *, 'kept' AS outcome FROM dimension ANTI JOIN edition USING (zone_id)
    UNION ALL SELECT *, 'inserted' FROM edition ANTI JOIN dimension USING (zone_id)
    UNION ALL SELECT *, 'unchanged' FROM (FROM edition INTERSECT FROM dimension)
    UNION ALL SELECT *, 'updated' FROM (FROM edition EXCEPT FROM dimension) SEMI JOIN dimension USING (zone_id)
)
SELECT *, (SELECT count(*) FROM {{valid_trips}} WHERE zone_id IN (pickup_zone_id, dropoff_zone_id)) AS trips
FROM merged
