SELECT column_name, zone_id, count(*) AS trips, min(pickup_date) AS first_date, max(pickup_date) AS last_date
FROM {{valid_trips}} UNPIVOT (zone_id FOR column_name IN (pickup_zone_id, dropoff_zone_id))
WHERE zone_id NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY ALL
