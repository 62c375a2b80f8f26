SELECT pickup_date, count(*) AS trip_count, fsum(total_amount) AS total_revenue FROM {{valid_trips}} GROUP BY ALL
