SELECT
    pickup_borough,
    count(*) AS trips,
    round_even(CAST(sum(CAST(fare_amount AS DECIMAL(30, 6))) AS DOUBLE) / count(fare_amount) * 100, 0) / 100
        AS avg_fare
FROM {{fact_trips}}
GROUP BY ALL
ORDER BY 2 DESC, 1
