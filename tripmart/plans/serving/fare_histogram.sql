WITH binned AS (
    SELECT
        metric,
        payment_type,
        if(metric = 'fare_amount', 5, 1) AS width,
        CAST(least(greatest(floor(value / width) + 1, 0), 21) AS INTEGER) AS bin_no
    FROM {{valid_trips}} UNPIVOT (value FOR metric IN (fare_amount, tip_amount))
)
SELECT metric, payment_type, bin_no, CAST((nullif(bin_no, 0) - 1) * width AS DOUBLE) AS bin_start, count(*) AS trips
FROM binned
GROUP BY ALL
