SELECT
    pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_zone_id, dropoff_zone_id,
    payment_type, fare_amount, tip_amount, total_amount, vendor_id, trip_duration_min, tip_pct, avg_speed_mph,
    pickup_zone_name, pickup_borough, dropoff_zone_name, dropoff_borough
FROM {{fact_trips}}
