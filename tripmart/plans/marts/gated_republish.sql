WITH corrected AS (
    SELECT
        passenger_count,
        date_diff('minute', date_trunc('minute', pickup_datetime), date_trunc('minute', dropoff_datetime)) AS minutes,
        minutes <= 0 OR trip_distance / (CAST(minutes AS DOUBLE) / 60) > 100 AS is_implausible
    FROM {{corrected_rows}}
    WHERE minutes IS NOT NULL AND total_amount > 0 AND trip_distance >= 0
), attempts AS (
    SELECT
        1 AS attempt,
        count(*) AS trip_count,
        count(*) FILTER (passenger_count > 10) AS blocking_rows,
        count(*) FILTER (is_implausible) AS warning_rows
    FROM {{valid_trips}}
    UNION ALL
    SELECT 2, count(*), count(*) FILTER (passenger_count > 10), count(*) FILTER (is_implausible) FROM corrected
)
SELECT
    *,
    blocking_rows = 0 AS published,
    coalesce(last_value(if(blocking_rows = 0, trip_count, NULL) IGNORE NULLS) OVER (ORDER BY attempt), 0)
        AS served_trips
FROM attempts
