WITH fact AS {{fact_trips}}, calendar AS (
    SELECT
        pickup_borough,
        CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS pickup_date
    FROM (SELECT DISTINCT pickup_borough FROM fact WHERE pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-17')
), series AS (
    SELECT pickup_borough, pickup_date, isodow(pickup_date) AS weekday, count(pickup_datetime) AS actual
    FROM calendar LEFT JOIN fact USING (pickup_borough, pickup_date)
    GROUP BY ALL
), pattern AS (
    SELECT pickup_borough, weekday, median(actual) AS predicted
    FROM series
    WHERE pickup_date <= DATE '2023-03-17'
    GROUP BY ALL
)
SELECT pickup_borough, pickup_date AS forecast_date, actual, predicted
FROM series JOIN pattern USING (pickup_borough, weekday)
WHERE pickup_date > DATE '2023-03-17'
