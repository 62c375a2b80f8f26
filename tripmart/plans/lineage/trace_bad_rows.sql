WITH fact AS {{fact_trips}}, bad AS (
    SELECT source_file, 'rejected' AS reason FROM {{delivered_rows}} WHERE NOT is_valid
    UNION ALL SELECT source_file, 'implausible' FROM fact WHERE is_implausible
    UNION ALL SELECT source_file, 'impossible' FROM fact WHERE is_impossible
    UNION ALL SELECT source_file, 'negative_fare' FROM fact WHERE fare_amount < 0
    UNION ALL SELECT source_file, 'unknown_zone' FROM fact WHERE has_unknown_zone
)
SELECT
    source_file,
    reason,
    count(*) AS bad_rows,
    file_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY reason) AS reason_share
FROM bad JOIN (SELECT source_file, count(*) AS file_rows FROM raw_trips GROUP BY ALL) AS files USING (source_file)
GROUP BY source_file, reason, file_rows
