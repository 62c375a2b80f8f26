SELECT
    grain,
    CAST(date_trunc(grain, pickup_date) AS DATE) AS period_start,
    count(*) AS trip_count,
    fsum(total_amount) AS total_revenue
FROM (SELECT unnest(['day', 'week', 'month']) AS grain, pickup_date, total_amount FROM {{valid_trips}})
GROUP BY ALL
