WITH rules AS (
    SELECT row_number() OVER () AS rule, * FROM (
        FROM suite_rules
        UNION ALL BY NAME
        SELECT 'physics' AS suite_name, 'between' AS rule_kind, 0.0::DOUBLE AS min_value, *
        FROM (VALUES ('trip_distance', 200.0::DOUBLE), ('trip_duration_min', 500.0)) AS ranges(target_column, max_value)
    )
), cells AS (
    FROM (
        SELECT CAST(COLUMNS([
            'passenger_count', 'trip_distance', 'fare_amount', 'tip_amount', 'total_amount', 'pickup_zone_id',
            'dropoff_zone_id', 'payment_type', 'vendor_id', 'trip_duration_min', 'tip_pct', 'avg_speed_mph'
        ]) AS DOUBLE), is_valid, load_date
        FROM {{delivered_rows}}
    ) UNPIVOT INCLUDE NULLS (value FOR target_column IN (COLUMNS(* EXCLUDE (is_valid, load_date))))
), counted AS (
    SELECT
        rule,
        load_date,
        count(*) FILTER (is_valid AND (rule_kind = 'not_null' OR value IS NOT NULL)) AS checked,
        count(*) FILTER (is_valid AND CASE rule_kind
            WHEN 'not_null' THEN value IS NULL
            WHEN 'between' THEN value < min_value OR value > max_value
            ELSE value IS NOT NULL AND list_contains(allowed, value) IS NOT TRUE
        END) AS failures
    FROM rules JOIN cells USING (target_column)
    WHERE rule_kind IN ('not_null', 'between', 'in_set')
    GROUP BY ALL
), graded AS (
    SELECT
        suite_name,
        CAST(load_date AS TIMESTAMP) AS run_at,
        trips,
        CASE
            WHEN checked IS NULL THEN 'invalid'
            WHEN failures = 0 OR (checked - failures) / checked >= coalesce(mostly, 1) THEN 'pass'
            WHEN severity = 'warn' THEN 'warn'
            ELSE 'fail'
        END AS status
    FROM (SELECT load_date, count(*) FILTER (is_valid) AS trips FROM {{delivered_rows}} GROUP BY ALL)
    JOIN rules ON true
    LEFT JOIN counted USING (rule, load_date)
), runs AS (
    SELECT
        suite_name,
        run_at,
        trips,
        count(*) FILTER (status = 'pass') AS passed,
        count(*) FILTER (status = 'warn') AS warned,
        count(*) FILTER (status = 'fail') AS failed,
        count(*) FILTER (status = 'invalid') AS invalid,
        bool_and(status IN ('pass', 'warn')) AS success
    FROM graded
    GROUP BY ALL
)
SELECT
    *,
    count(*) FILTER (NOT success) OVER so_far AS failed_runs,
    max(run_at) FILTER (success) OVER so_far AS last_success_at,
    lead(run_at) OVER so_far IS NULL AS is_latest
FROM runs
WINDOW so_far AS (PARTITION BY suite_name ORDER BY run_at)
