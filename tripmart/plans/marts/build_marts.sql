WITH trips AS (SELECT count(*) AS row_count, fsum(total_amount) AS revenue FROM {{valid_trips}})
SELECT 'stg_taxi_trips' AS model_name, 'view' AS materialized, * FROM trips
UNION ALL SELECT 'int_trips_enriched', 'view', * FROM trips
UNION ALL SELECT 'fct_trips', 'table', * FROM trips
UNION ALL SELECT 'stg_taxi_zones', 'view', count(*), NULL FROM taxi_zones
UNION ALL SELECT 'dim_zones', 'table', count(*), NULL FROM taxi_zones
UNION ALL SELECT 'dim_dates', 'table', count(*), NULL FROM {{dim_dates}}
UNION ALL SELECT 'agg_daily_revenue', 'table', count(*), fsum(total_revenue) FROM {{daily_revenue}}
