SELECT pickup_date, trip_count, total_fare, total_tips, total_revenue FROM {{daily_revenue}}
