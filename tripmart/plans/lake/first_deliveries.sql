SELECT
    source_file, load_date, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    pu_location_id, do_location_id, payment_type, fare_amount, tip_amount, total_amount, airport_fee
FROM {{delivered_rows}}
