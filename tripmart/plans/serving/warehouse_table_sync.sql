SELECT
    pickup_date,
    pickup_zone_id,
    pickup_zone_name AS zone_name,
    count(*) AS trips,
    fsum(total_amount) AS revenue,
    max(pickup_datetime) AS last_pickup
FROM {{fact_trips}}
GROUP BY ALL
