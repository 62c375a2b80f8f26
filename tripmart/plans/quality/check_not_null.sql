SELECT
    source_file,
    pickup_datetime,
    dropoff_datetime,
    pu_location_id AS pickup_zone_id,
    do_location_id AS dropoff_zone_id,
    total_amount,
    concat_ws(
        ',',
        if(pickup_datetime IS NULL, 'pickup_datetime', NULL),
        if(dropoff_datetime IS NULL, 'dropoff_datetime', NULL),
        if(pu_location_id IS NULL, 'pickup_zone_id', NULL),
        if(do_location_id IS NULL, 'dropoff_zone_id', NULL),
        if(total_amount IS NULL, 'total_amount', NULL)
    ) AS null_columns
FROM {{delivered_rows}}
WHERE null_columns <> ''
