SELECT pickup_month, load_date, count(*) AS trips, fsum(total_amount) AS revenue FROM {{valid_trips}} GROUP BY ALL
