SELECT
    CAST(row_number() OVER (ORDER BY load_date) AS INTEGER) AS snapshot_no,
    load_date,
    nullif(snapshot_no - 1, 0) AS parent_no,
    count(DISTINCT source_file) AS added_files,
    count(*) AS added_rows,
    CAST(sum(count(*)) OVER (ORDER BY load_date) AS BIGINT) AS total_rows
FROM raw_trips
GROUP BY load_date
