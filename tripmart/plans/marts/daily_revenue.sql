SELECT
    pickup_date,
    count(*) AS trip_count,
    fsum(fare_amount) AS total_fare,
    fsum(tip_amount) AS total_tips,
    fsum(total_amount) AS total_revenue,
    round_even(CAST(sum(CAST(trip_distance AS DECIMAL(30, 6))) AS DOUBLE) / count(*) * 10000, 0) / 10000
        AS avg_trip_distance,
    round_even(sum(trip_duration_min) / count(*) * 100, 0) / 100 AS avg_trip_duration_min,
    round_even(avg(tip_pct) * 100, 0) / 100 AS avg_tip_pct
FROM {{valid_trips}}
GROUP BY ALL
