SELECT
    CAST(moment AS DATE) AS as_of,
    count(DISTINCT pickup_date) AS row_count,
    count(pickup_date) AS trip_count,
    count(pickup_date) < 100 AS fired
FROM generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY) AS days(moment)
LEFT JOIN {{valid_trips}} AS trips ON pickup_date = moment
GROUP BY ALL
