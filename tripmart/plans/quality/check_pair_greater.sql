SELECT
    vendor_id, pickup_datetime, dropoff_datetime,
    (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1000000 AS gap_seconds
FROM {{valid_trips}}
WHERE gap_seconds <= 0
