SELECT pickup_date, pickup_borough, count(*) AS trips, fsum(total_amount) AS revenue
FROM {{fact_trips}}
WHERE pickup_date BETWEEN DATE '2023-01-25' AND DATE '2023-02-07'
GROUP BY ALL
