-- Every reissued row in the lake's names and types, and whether it belongs to its file's latest copy.
SELECT
    source_file,
    load_date,
    CAST(vendorid AS INTEGER) AS vendor_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    passenger_count,
    if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
    pulocationid AS pu_location_id,
    dolocationid AS do_location_id,
    TRY_CAST(regexp_extract(payment_type, '^ *([0-9]+) *$', 1) AS INTEGER) AS payment_type,
    CAST(fare_amount AS DOUBLE) AS fare_amount,
    CAST(tip_amount AS DOUBLE) AS tip_amount,
    CAST(total_amount AS DOUBLE) AS total_amount,
    CAST(cordon_fee AS DOUBLE) AS cordon_fee,
    load_date = max(load_date) OVER (PARTITION BY source_file) AS is_latest
FROM reissued_trips
