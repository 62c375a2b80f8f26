WITH trips AS {{valid_trips}}
SELECT
    zone_id,
    coalesce(zone_name, '') AS zone_name,
    coalesce(borough, '') AS borough,
    coalesce(pickups, 0) AS pickups,
    coalesce(dropoffs, 0) AS dropoffs
FROM {{dim_zones}} AS zones
FULL JOIN (SELECT pickup_zone_id AS zone_id, count(*) AS pickups FROM trips GROUP BY ALL) AS starts USING (zone_id)
FULL JOIN (SELECT dropoff_zone_id AS zone_id, count(*) AS dropoffs FROM trips GROUP BY ALL) AS ends USING (zone_id)
