SELECT
    msg_partition,
    msg_offset,
    CAST(pickup_datetime AS DATE) AS pickup_date,
    pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
    pickup_zone_id, dropoff_zone_id,
    coalesce(origin.zonename, '') AS pickup_zone_name,
    coalesce(origin.borough, '') AS pickup_borough,
    coalesce(destination.zonename, '') AS dropoff_zone_name,
    coalesce(destination.borough, '') AS dropoff_borough,
    payment_type,
    vendor_id,
    date_diff('minute', date_trunc('minute', pickup_datetime), date_trunc('minute', dropoff_datetime))
        AS trip_duration_min,
    if(fare_amount > 0, tip_amount / fare_amount * 100, 0) AS tip_pct,
    if(trip_duration_min > 0, trip_distance / (CAST(trip_duration_min AS DOUBLE) / 60), NULL) AS avg_speed_mph
FROM {{parsed_messages}} AS message
LEFT JOIN taxi_zones AS origin ON origin.locationid = pickup_zone_id
LEFT JOIN taxi_zones AS destination ON destination.locationid = dropoff_zone_id
WHERE reason IS NULL
