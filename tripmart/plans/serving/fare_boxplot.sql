SELECT
    metric,
    payment_type,
    count(*) AS trips,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median_value,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM {{valid_trips}} UNPIVOT (value FOR metric IN (fare_amount, tip_amount))
GROUP BY ALL
