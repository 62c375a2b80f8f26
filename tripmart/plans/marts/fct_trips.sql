SELECT
    pickup_date, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount,
    total_amount, pickup_zone_id, dropoff_zone_id, pickup_zone_name, pickup_borough, dropoff_zone_name,
    dropoff_borough, payment_type, vendor_id, trip_duration_min, tip_pct, avg_speed_mph
FROM {{fact_trips}}
