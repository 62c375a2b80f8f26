SELECT
    'before' AS stage,
    count(*) AS row_count,
    min(tpep_pickup_datetime) AS first_pickup,
    max(tpep_pickup_datetime) AS last_pickup
FROM raw_trips
WHERE load_date <= DATE '2023-02-28'
UNION ALL
SELECT 'after', count(*), min(tpep_pickup_datetime), max(tpep_pickup_datetime) FROM raw_trips
