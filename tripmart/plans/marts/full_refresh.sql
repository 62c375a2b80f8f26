WITH sizes AS (
    SELECT model_name AS table_name, row_count AS size FROM {{build_marts}}
    UNION ALL SELECT 'lake_trips', count(*) FROM raw_trips
), failed AS (
    SELECT 'stg_taxi_zones' AS name FROM taxi_zones WHERE zonename IS NULL
    UNION SELECT 'dim_zones' FROM taxi_zones WHERE borough IS NULL
    UNION SELECT 'int_trips_enriched' FROM {{valid_trips}} WHERE passenger_count > 10
), skipped AS (
    SELECT unnest(['dim_zones', 'int_trips_enriched']) FROM failed WHERE name = 'stg_taxi_zones'
    UNION SELECT unnest(['fct_trips', 'dim_dates', 'agg_daily_revenue']) FROM failed WHERE name <> 'dim_zones'
)
SELECT table_name, status, if(status = 'skipped', NULL, size) AS row_count
FROM (
    SELECT
        *,
        CASE
            WHEN table_name IN (FROM skipped) THEN 'skipped'
            WHEN table_name IN (FROM failed) THEN 'failed'
            ELSE 'ok'
        END AS status
    FROM sizes
)
