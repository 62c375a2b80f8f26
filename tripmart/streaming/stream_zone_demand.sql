SELECT
    date_trunc('hour', pickup_datetime) AS window_start,
    pickup_zone_id,
    pickup_borough,
    count(*) AS trips,
    fsum(total_amount) AS revenue
FROM {{stream_trips}}
GROUP BY ALL
