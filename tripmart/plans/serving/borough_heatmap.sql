SELECT pickup_borough, dropoff_borough, count(*) AS trips, fsum(total_amount) AS revenue
FROM {{fact_trips}}
GROUP BY ALL
