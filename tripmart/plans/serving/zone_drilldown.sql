SELECT
    pickup_zone_id,
    CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week,
    CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
    count(*) AS trips,
    fsum(total_amount) AS revenue,
    avg(trip_duration_min) AS avg_duration_min
FROM {{fact_trips}}
WHERE service_zone = 'Airfields'
GROUP BY ALL
