SELECT
    pickup_date,
    payment_type,
    count(DISTINCT source_file) AS partials,
    count(*) AS trip_count,
    fsum(total_amount) AS total_revenue,
    fsum(tip_amount) AS total_tips,
    favg(tip_amount) AS avg_tip
FROM {{valid_trips}}
GROUP BY ALL
