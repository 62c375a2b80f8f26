SELECT
    *,
    100 * (row_count - expected) / expected AS change_pct,
    coalesce(abs(row_count - expected) * 20 <= expected, true) AS success
FROM (
    SELECT load_date, count(*) AS row_count, lag(count(*)) OVER (ORDER BY load_date) AS expected
    FROM raw_trips
    GROUP BY load_date
)
