SELECT vendor_id, pickup_datetime, trip_duration_min, trip_distance, avg_speed_mph
FROM {{valid_trips}}
WHERE is_impossible
