WITH dated AS (
    SELECT 'fct_trips' AS mart, pickup_date AS day FROM {{valid_trips}}
    UNION ALL SELECT 'agg_daily_revenue', pickup_date FROM {{daily_revenue}}
    UNION ALL SELECT 'dim_dates', date_day FROM {{dim_dates}}
    UNION ALL SELECT 'dim_zones', NULL FROM taxi_zones
)
SELECT
    marts.mart,
    count(dated.mart) AS row_count,
    max(day) FILTER (day <= DATE '2023-04-10') AS latest_date,
    CAST(DATE '2023-04-10' - latest_date AS INTEGER) AS age_days,
    count(*) FILTER (day > DATE '2023-04-10') AS future_rows
FROM unnest(['fct_trips', 'agg_daily_revenue', 'dim_dates', 'dim_zones']) AS marts(mart)
LEFT JOIN dated ON dated.mart = marts.mart
GROUP BY marts.mart
