SELECT
    source_file, pickup_datetime, dropoff_datetime, trip_distance, total_amount,
    CASE
        WHEN pickup_datetime IS NULL THEN 'missing_pickup'
        WHEN dropoff_datetime IS NULL THEN 'missing_dropoff'
        WHEN coalesce(total_amount, 0) <= 0 THEN 'bad_total'
        ELSE 'bad_distance'
    END AS reason
FROM {{delivered_rows}}
WHERE NOT is_valid
