WITH cells AS (
    SELECT *, if(isnan(cell), NULL, cell) + 0 AS value
    FROM (
        SELECT CAST(COLUMNS(* EXCLUDE (
            tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, source_file, load_date
        )) AS DOUBLE), load_date
        -- The row of nulls keeps every column present when the table is empty.
        FROM (FROM raw_trips UNION ALL BY NAME SELECT NULL AS load_date)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
)
SELECT
    column_name,
    count(load_date) AS row_count,
    count(load_date) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (isnan(cell)) AS nan_count,
    count(DISTINCT value) AS distinct_count,
    min(value) AS min_value,
    max(value) AS max_value,
    favg(value) AS mean_value,
    stddev_samp(value) AS stddev_value
FROM cells
GROUP BY ALL
