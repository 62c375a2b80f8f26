SELECT
    CAST(moment AS DATE) AS date_day,
    CAST(year(moment) AS INTEGER) AS year,
    CAST(month(moment) AS INTEGER) AS month,
    CAST(isodow(moment) AS INTEGER) AS day_of_week,
    CAST(day(moment) AS INTEGER) AS day_of_month,
    CAST(quarter(moment) AS INTEGER) AS quarter,
    dayname(moment) IN ('Saturday', 'Sunday') AS is_weekend,
    monthname(moment) AS month_name,
    dayname(moment) AS day_name
FROM (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY)) AS moment
    FROM {{valid_trips}}
)
