WITH stages(stage, last_load) AS (
    VALUES ('built', DATE '2023-01-31'), ('rebuilt', DATE '2023-02-28'), ('loaded', DATE 'infinity'),
        ('deleted', DATE 'infinity')
), present AS (
    FROM stages JOIN {{valid_trips}} ON load_date <= last_load
    WHERE stage <> 'deleted' OR (fare_amount < 0 OR pickup_date < DATE '2023-01-01') IS NOT TRUE
), measured AS (
    SELECT
        stage,
        count(pickup_date) AS trips,
        count(DISTINCT pickup_date) AS days,
        min(pickup_date) AS first_date,
        max(pickup_date) AS last_date,
        fsum(total_amount) AS revenue
    FROM stages LEFT JOIN present USING (stage)
    GROUP BY ALL
)
SELECT stage, 'fct_trips' AS mart, trips AS row_count, first_date, last_date, revenue FROM measured
UNION ALL SELECT stage, 'agg_daily_revenue', days, first_date, last_date, revenue FROM measured
UNION ALL SELECT stage, 'dim_dates', coalesce(last_date - first_date + 1, 0), first_date, last_date, NULL FROM measured
UNION ALL SELECT stage, 'dim_zones', (SELECT count(*) FROM taxi_zones), NULL, NULL, NULL FROM measured
