SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id,
    count(*) AS copies,
    count(DISTINCT source_file) AS files,
    fsum(total_amount) - max(total_amount) AS excess_amount
FROM {{valid_trips}}
GROUP BY ALL
HAVING copies > 1
