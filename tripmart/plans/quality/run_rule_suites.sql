WITH cells AS (
    FROM (
        SELECT CAST(COLUMNS([
            'passenger_count', 'trip_distance', 'fare_amount', 'tip_amount', 'total_amount', 'pickup_zone_id',
            'dropoff_zone_id', 'payment_type', 'vendor_id', 'trip_duration_min', 'tip_pct', 'avg_speed_mph'
        ]) AS DOUBLE), is_valid
        -- The row of nulls keeps every column present when there are no trips.
        FROM (FROM {{valid_trips}} UNION ALL BY NAME SELECT false AS is_valid)
    ) UNPIVOT INCLUDE NULLS (value FOR target_column IN (COLUMNS(* EXCLUDE (is_valid))))
), counted AS (
    SELECT
        rule_id,
        count(*) FILTER (is_valid AND (rule_kind = 'not_null' OR value IS NOT NULL)) AS checked,
        count(*) FILTER (is_valid AND CASE rule_kind
            WHEN 'not_null' THEN value IS NULL
            WHEN 'between' THEN value < min_value OR value > max_value
            ELSE value IS NOT NULL AND list_contains(allowed, value) IS NOT TRUE
        END) AS failures
    FROM suite_rules JOIN cells USING (target_column)
    WHERE rule_kind IN ('not_null', 'between', 'in_set')
    GROUP BY ALL
), graded AS (
    SELECT
        rule_id,
        suite_name,
        checked,
        failures,
        CASE
            WHEN checked IS NULL THEN 'invalid'
            WHEN failures = 0 OR (checked - failures) / checked >= coalesce(mostly, 1) THEN 'pass'
            WHEN severity = 'warn' THEN 'warn'
            ELSE 'fail'
        END AS status
    FROM suite_rules LEFT JOIN counted USING (rule_id)
)
SELECT *, NOT bool_or(status IN ('fail', 'invalid')) OVER (PARTITION BY suite_name) AS suite_success FROM graded
