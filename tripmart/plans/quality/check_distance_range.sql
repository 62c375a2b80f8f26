SELECT
    'trip_distance' AS column_name,
    CAST(0 AS DOUBLE) AS min_value,
    CAST(200 AS DOUBLE) AS max_value,
    count(*) AS element_count,
    count(*) FILTER (trip_distance NOT BETWEEN 0 AND 200) AS unexpected_count,
    100 * unexpected_count / nullif(element_count, 0) AS unexpected_pct,
    unexpected_count = 0 AS success
FROM {{valid_trips}}
