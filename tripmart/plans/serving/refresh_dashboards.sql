WITH fact AS {{fact_trips}}, totals AS (
    SELECT
        'by_date' AS dataset, count(DISTINCT pickup_date) AS row_count, count(*) AS trips, fsum(total_amount) AS revenue
    FROM fact
    UNION ALL
    SELECT 'by_boroughs', count(DISTINCT (pickup_borough, dropoff_borough)), count(*), fsum(total_amount) FROM fact
    UNION ALL
    SELECT 'by_zone', count(DISTINCT pickup_zone_id), count(*), fsum(total_amount) FROM fact
    UNION ALL
    SELECT
        'by_fare',
        count(DISTINCT (payment_type, least(greatest(floor(fare_amount / 5), -1), 20))),
        count(*),
        fsum(total_amount)
    FROM fact
    WHERE fare_amount IS NOT NULL
)
SELECT * REPLACE (coalesce(revenue, 0) AS revenue) FROM totals
