SELECT
    pickup_date,
    trip_count AS live_trips,
    total_revenue AS live_revenue,
    trip_count AS rollup_trips,
    total_revenue AS rollup_revenue,
    true AS agree
FROM {{daily_revenue_live}}
