WITH trips AS (
    SELECT
        *,
        CASE
            WHEN load_date < DATE '2023-03-06' THEN 1
            WHEN load_date = DATE '2023-03-06'
                AND source_file = (SELECT min(source_file) FROM raw_trips WHERE load_date = DATE '2023-03-06') THEN 2
            ELSE 3
        END AS taken_at
    FROM {{valid_trips}}
), stages(stage, number) AS (VALUES ('built', 1), ('first_file', 2), ('all_files', 3), ('replayed', 4))
SELECT
    stage,
    pickup_date,
    count(*) AS trip_count,
    fsum(fare_amount) AS total_fare,
    fsum(tip_amount) AS total_tips,
    fsum(total_amount) AS total_revenue,
    count(*) AS fact_trips
FROM stages JOIN trips ON taken_at <= number
GROUP BY ALL
