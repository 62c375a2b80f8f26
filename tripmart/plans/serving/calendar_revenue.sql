WITH calendar AS (
    SELECT
        date_day AS pickup_date,
        is_weekend,
        CAST(count(*) OVER (PARTITION BY year, month, is_weekend) AS INTEGER) AS calendar_days
    FROM {{dim_dates}}
)
SELECT
    pickup_month,
    is_weekend,
    service_zone,
    count(*) AS trips,
    fsum(total_amount) AS revenue,
    calendar_days,
    CAST(count(DISTINCT pickup_date) AS INTEGER) AS active_days,
    revenue / calendar_days AS revenue_per_day
FROM {{fact_trips}} AS fact JOIN calendar USING (pickup_date)
GROUP BY pickup_month, is_weekend, service_zone, calendar_days
