WITH samples AS (
    SELECT
        pickup_zone_id,
        metric,
        list(value ORDER BY value) FILTER (load_date <= DATE '2023-02-28') AS training,
        coalesce(list(value) FILTER (load_date > DATE '2023-02-28'), []) AS later
    FROM {{valid_trips}} UNPIVOT (value FOR metric IN (fare_amount, trip_distance))
    GROUP BY ALL
), bounds AS (
    SELECT
        *,
        len(training) AS trained,
        len(later) AS checked,
        training[(trained + 99) // 100] AS lower_bound,
        training[(trained * 99 + 99) // 100] AS upper_bound
    FROM samples
)
SELECT * EXCLUDE (training, later), len([x FOR x IN later IF x < lower_bound OR x > upper_bound]) AS violations
FROM bounds
WHERE trained >= 50
