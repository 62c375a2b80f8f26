WITH edition AS {{seed_zones}}, trips AS {{valid_trips}}, repeated AS (
    SELECT zone_id FROM edition GROUP BY ALL HAVING count(*) > 1
), counted AS (
    SELECT 'not_null_borough' AS check_name, count(*) AS failures FROM edition WHERE borough IS NULL
    UNION ALL SELECT 'not_null_zone_name', count(*) FROM edition WHERE zone_name IS NULL
    UNION ALL SELECT 'unique_zone_id', count(*) FROM repeated
    UNION ALL SELECT 'trips_multiplied', count(*) FROM trips
        WHERE pickup_zone_id IN (FROM repeated) OR dropoff_zone_id IN (FROM repeated)
    UNION ALL SELECT 'trips_unmatched', count(*) FROM trips
        WHERE pickup_zone_id NOT IN (SELECT zone_id FROM edition)
            OR dropoff_zone_id NOT IN (SELECT zone_id FROM edition)
)
SELECT *, failures = 0 AS success FROM counted
