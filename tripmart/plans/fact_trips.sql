-- Valid trips with the labels of both their zones.
SELECT
    trip.*,
    coalesce(origin.zonename, '') AS pickup_zone_name,
    coalesce(origin.borough, '') AS pickup_borough,
    coalesce(origin.service_zone, '') AS service_zone,
    coalesce(destination.zonename, '') AS dropoff_zone_name,
    coalesce(destination.borough, '') AS dropoff_borough,
    origin.locationid IS NULL OR destination.locationid IS NULL AS has_unknown_zone
FROM {{valid_trips}} AS trip
LEFT JOIN taxi_zones AS origin ON origin.locationid = trip.pickup_zone_id
LEFT JOIN taxi_zones AS destination ON destination.locationid = trip.dropoff_zone_id
