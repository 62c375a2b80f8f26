WITH sound AS (
    SELECT source_file, count(*) AS sound_rows
    FROM {{fact_trips}}
    WHERE NOT is_implausible AND NOT has_unknown_zone
    GROUP BY ALL
)
SELECT
    source_file,
    row_count,
    row_count - coalesce(sound_rows, 0) AS bad_rows,
    CASE WHEN bad_rows * 10 > row_count THEN 'fail' WHEN bad_rows * 100 > row_count * 3 THEN 'warn' ELSE 'pass' END
        AS status,
    if(status = 'fail', 0, row_count) AS admitted_rows
FROM (SELECT source_file, count(*) AS row_count FROM raw_trips GROUP BY ALL) AS files
LEFT JOIN sound USING (source_file)
