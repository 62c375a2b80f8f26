SELECT pickup_date, trip_count AS trips, total_revenue AS revenue
FROM {{export_revenue_report}}
ORDER BY 1 DESC
LIMIT 30
