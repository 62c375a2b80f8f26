SELECT
    pickup_borough,
    CAST(row_number() OVER (borough ORDER BY count(*) DESC, pickup_zone_id, dropoff_zone_id) AS INTEGER) AS route_rank,
    pickup_zone_id,
    dropoff_zone_id,
    count(*) AS trips,
    fsum(total_amount) AS revenue,
    count(*) / sum(count(*)) OVER borough AS trip_share
FROM {{fact_trips}}
GROUP BY pickup_borough, pickup_zone_id, dropoff_zone_id
WINDOW borough AS (PARTITION BY pickup_borough)
QUALIFY route_rank <= 10
