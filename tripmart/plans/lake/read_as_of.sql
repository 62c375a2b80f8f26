SELECT
    pickup_date,
    count(*) FILTER (load_date <= DATE '2023-02-15') AS trips_then,
    coalesce(fsum(total_amount) FILTER (load_date <= DATE '2023-02-15'), 0) AS revenue_then,
    count(*) AS trips_now,
    fsum(total_amount) AS revenue_now
FROM {{valid_trips}}
GROUP BY ALL
