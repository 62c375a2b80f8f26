SELECT pickup_datetime, dropoff_datetime, trip_distance, trip_duration_min, avg_speed_mph, total_amount
FROM {{valid_trips}}
WHERE is_implausible
