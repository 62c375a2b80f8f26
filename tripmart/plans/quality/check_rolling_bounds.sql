WITH fares AS (
    SELECT pickup_date, fare_amount FROM {{valid_trips}} WHERE fare_amount IS NOT NULL
), bounds AS (
    SELECT
        days.pickup_date,
        count(fare_amount) AS history_rows,
        favg(fare_amount) - 3 * stddev_samp(fare_amount) AS lower_bound,
        favg(fare_amount) + 3 * stddev_samp(fare_amount) AS upper_bound
    FROM (SELECT DISTINCT pickup_date FROM fares) AS days
    LEFT JOIN fares ON fares.pickup_date BETWEEN days.pickup_date - 7 AND days.pickup_date - 1
    GROUP BY ALL
)
SELECT
    pickup_date,
    count(*) AS checked,
    history_rows,
    lower_bound,
    upper_bound,
    count(*) FILTER (fare_amount NOT BETWEEN lower_bound AND upper_bound) AS violations
FROM fares JOIN bounds USING (pickup_date)
GROUP BY ALL
