-- Every raw row under its lake and model names, with its measures and whether it is a valid trip.
SELECT
    *,
    CAST(pickup_datetime AS DATE) AS pickup_date,
    CAST(year(pickup_datetime) * 100 + month(pickup_datetime) AS INTEGER) AS pickup_month,
    coalesce(pu_location_id, 0) AS pickup_zone_id,
    coalesce(do_location_id, 0) AS dropoff_zone_id,
    date_diff('minute', date_trunc('minute', pickup_datetime), date_trunc('minute', dropoff_datetime))
        AS trip_duration_min,
    if(trip_duration_min > 0, trip_distance / (CAST(trip_duration_min AS DOUBLE) / 60), NULL) AS avg_speed_mph,
    if(fare_amount > 0, tip_amount / fare_amount * 100, 0) AS tip_pct,
    coalesce(trip_duration_min IS NOT NULL AND total_amount > 0 AND trip_distance >= 0, false) AS is_valid,
    coalesce(trip_duration_min <= 0 OR avg_speed_mph > 100, false) AS is_implausible,
    coalesce(trip_duration_min < 0 OR avg_speed_mph > 150, false) AS is_impossible
FROM (
    SELECT
        * REPLACE (
            TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
            if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
            if(isnan(ratecodeid), NULL, ratecodeid) AS ratecodeid,
            if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
            if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
            if(isnan(total_amount), NULL, total_amount) AS total_amount,
            if(isnan(airport_fee), NULL, airport_fee) AS airport_fee
        ),
        vendorid AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        pulocationid AS pu_location_id,
        dolocationid AS do_location_id
    FROM raw_trips
)
