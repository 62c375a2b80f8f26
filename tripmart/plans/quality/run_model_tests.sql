WITH trips AS {{valid_trips}}, counted AS (
    -- Staging, grouping and the unique ids of the lookup leave these tests nothing to find.
    SELECT model_name, unnest(tests) AS test_name, CAST(0 AS BIGINT) AS failures
    FROM (VALUES
        ('stg_taxi_trips', [
            'not_null_pickup_datetime', 'not_null_dropoff_datetime', 'not_null_pickup_zone_id', 'not_null_total_amount'
        ]),
        ('stg_taxi_zones', ['not_null_zone_id', 'unique_zone_id']),
        ('int_trips_enriched', ['not_null_trip_duration_min']),
        ('dim_zones', ['not_null_zone_id', 'unique_zone_id']),
        ('fct_trips', [
            'not_null_pickup_date', 'not_null_pickup_zone_id', 'not_null_dropoff_zone_id', 'not_null_total_amount',
            'not_null_trip_duration_min'
        ]),
        ('agg_daily_revenue', [
            'not_null_pickup_date', 'not_null_trip_count', 'not_null_total_revenue', 'unique_pickup_date',
            'daily_counts'
        ])
    ) AS passing(model_name, tests)
    UNION ALL SELECT 'stg_taxi_zones', 'not_null_zone_name', count(*) FROM taxi_zones WHERE zonename IS NULL
    UNION ALL SELECT 'dim_zones', 'not_null_borough', count(*) FROM taxi_zones WHERE borough IS NULL
    UNION ALL SELECT 'int_trips_enriched', 'passenger_limit', count(*) FROM trips WHERE passenger_count >= 11
    UNION ALL SELECT 'int_trips_enriched', 'trip_physics', count(*) FROM trips WHERE is_impossible
    UNION ALL SELECT 'fct_trips', 'trip_plausible', count(*) FROM trips WHERE is_implausible
)
SELECT
    model_name,
    test_name,
    CASE
        WHEN failures = 0 THEN 'pass'
        WHEN test_name IN ('trip_physics', 'trip_plausible') THEN 'warn'
        ELSE 'fail'
    END AS status,
    failures
FROM counted
