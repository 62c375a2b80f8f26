SELECT
    pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_zone_id, dropoff_zone_id,
    payment_type, fare_amount, tip_amount, total_amount, vendor_id
FROM {{valid_trips}}
