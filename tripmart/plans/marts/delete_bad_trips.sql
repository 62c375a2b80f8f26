SELECT
    pickup_month,
    count(*) AS rows_before,
    count(*) FILTER (deleted) AS rows_deleted,
    count(*) FILTER (NOT deleted) AS rows_after,
    coalesce(fsum(total_amount) FILTER (NOT deleted), 0) AS revenue_after
FROM (SELECT *, (fare_amount < 0 OR pickup_date < DATE '2023-01-01') IS TRUE AS deleted FROM {{valid_trips}})
GROUP BY ALL
