SELECT
    source_file,
    CASE WHEN delivered IS NULL THEN 'inserted' WHEN is_latest THEN 'replaced' ELSE 'kept' END AS outcome,
    coalesce(delivered, 0) AS rows_before,
    count(*) AS rows_after,
    max(load_date) AS load_date,
    fsum(total_amount) AS amount_after
FROM {{corrected_rows}} AS corrected
LEFT JOIN (SELECT source_file, count(*) AS delivered FROM raw_trips GROUP BY ALL) AS original USING (source_file)
GROUP BY ALL
