-- Least squares in two steps: the duration is fitted to what the distance leaves unexplained.
WITH metered AS (
    SELECT pickup_month, fare_amount AS fare, trip_distance AS miles, trip_duration_min AS minutes
    FROM {{valid_trips}}
    WHERE ratecodeid = 1 AND fare > 0 AND fare <= 250 AND minutes BETWEEN 1 AND 120 AND miles > 0 AND miles <= minutes
    QUALIFY count(*) OVER (PARTITION BY pickup_month) >= 100
), beyond_distance AS (
    SELECT *, minutes - miles * regr_slope(minutes, miles) OVER (PARTITION BY pickup_month) AS delay FROM metered
), timed AS (
    SELECT *, regr_slope(fare, delay) OVER (PARTITION BY pickup_month) AS per_minute FROM beyond_distance
), fitted AS (
    SELECT
        *,
        regr_intercept(fare - per_minute * minutes, miles) OVER (PARTITION BY pickup_month) AS base_fare,
        regr_slope(fare - per_minute * minutes, miles) OVER (PARTITION BY pickup_month) AS per_mile,
        fare - base_fare - per_mile * miles - per_minute * minutes AS residual
    FROM timed
)
SELECT
    pickup_month,
    count(*) AS trips,
    any_value(base_fare) AS base_fare,
    any_value(per_mile) AS per_mile,
    any_value(per_minute) AS per_minute,
    any_value(error) AS rmse,
    count(*) FILTER (abs(residual) > 3 * error AND abs(residual) > 1) AS outliers
FROM (SELECT *, sqrt(avg(residual * residual) OVER (PARTITION BY pickup_month)) AS error FROM fitted)
GROUP BY ALL
