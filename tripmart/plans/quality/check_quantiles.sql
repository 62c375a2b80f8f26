WITH loads AS (
    SELECT load_date, list(fare_amount ORDER BY fare_amount) AS fares
    FROM {{valid_trips}}
    WHERE fare_amount IS NOT NULL
    GROUP BY ALL
), ranges AS (
    SELECT
        *,
        unnest([5, 25, 50, 75, 95]) AS pct,
        CAST(unnest([4, 8, 12, 18, 45]) AS DOUBLE) AS min_value,
        CAST(unnest([9, 14, 16, 30, 75]) AS DOUBLE) AS max_value
    FROM loads
)
SELECT
    load_date,
    pct,
    fares[(len(fares) * pct + 99) // 100] AS observed,
    min_value,
    max_value,
    observed BETWEEN min_value AND max_value AS success
FROM ranges
